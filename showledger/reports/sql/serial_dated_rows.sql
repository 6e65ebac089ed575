-- Sheet rows whose start serial is a day of the years 1 to 9999, with that day.
SELECT *, DATE '1899-12-30' + floor(start_serial)::INT AS serial_day
FROM sheet_rows
WHERE start_serial >= -693593 AND start_serial < 2958466
