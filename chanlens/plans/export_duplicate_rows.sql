-- Rows, distinct rows (every column, null equal to null) and repeats per export.
SELECT export, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
SELECT 'hotel_bookings' AS export, (SELECT count(*) FROM hotel_bookings) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_bookings)) AS distinct_rows
UNION ALL SELECT 'flight_invoices', (SELECT count(*) FROM flight_invoices),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_invoices))
UNION ALL SELECT 'bus_bookings', (SELECT count(*) FROM bus_bookings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bus_bookings))
UNION ALL SELECT 'intflight_tickets', (SELECT count(*) FROM intflight_tickets),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM intflight_tickets))
UNION ALL SELECT 'inthotel_bookings', (SELECT count(*) FROM inthotel_bookings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM inthotel_bookings))
UNION ALL SELECT 'train_tickets', (SELECT count(*) FROM train_tickets),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM train_tickets))
)
