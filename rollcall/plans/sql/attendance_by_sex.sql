-- uses: attendance_report
SELECT category AS sexo_lbl, persons, tasa_asistencia, tasa_sin_nulos FROM attendance_report WHERE breakdown = 'sexo'
