-- uses: attendance_report
SELECT category AS region, persons, tasa_asistencia, tasa_sin_nulos FROM attendance_report WHERE breakdown = 'region'
