-- uses: attendance_report
SELECT category::INT AS edad, persons, tasa_asistencia, tasa_sin_nulos FROM attendance_report WHERE breakdown = 'edad'
