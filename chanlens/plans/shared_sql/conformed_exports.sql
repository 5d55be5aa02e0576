conformed AS (
    SELECT 'hotel' AS vertical, booking_id AS order_id, registered_date AS sold_at,
           CAST(registered_date AS DATE) AS day, tag, lower(discount_code) AS code,
           CASE WHEN CAST(discount_code_value AS VARCHAR) LIKE '%nan' THEN NULL ELSE discount_code_value END AS discount,
           CASE WHEN CAST(room_nights AS VARCHAR) LIKE '%nan' THEN NULL ELSE room_nights END AS units, utm_campaign AS utm,
           channel AS sales_channel, CAST(NULL AS VARCHAR) AS status, mobile AS phone,
           CAST(NULL AS BOOLEAN) AS new_user, CAST(NULL AS BOOLEAN) AS fulfilled,
           strftime(registered_date, '%Y-%m-%d %H:%M:%S.%f') AS raw_time
    FROM hotel_bookings
    UNION ALL
    SELECT 'flight', invoice_id, created_date, CAST(created_date AS DATE), discount_code_tag,
           lower(discount_code), CASE WHEN CAST(discount_amount AS VARCHAR) LIKE '%nan' THEN NULL ELSE discount_amount END, CAST(ticket_count AS DOUBLE), utm_campaign,
           channel, invoice_status, mobile, is_new_user_total, NULL,
           strftime(created_date, '%Y-%m-%d %H:%M:%S.%f')
    FROM flight_invoices
    UNION ALL
    SELECT 'bus', book_id, pay_at, CAST(pay_at AS DATE), discount_code_tag, lower(discount_code),
           CASE WHEN CAST(discount_amount AS VARCHAR) LIKE '%nan' THEN NULL ELSE discount_amount END, CAST(number_of_seats_per_book AS DOUBLE), utm_tag, NULL,
           ticket_status, NULL, NULL, NULL, strftime(pay_at, '%Y-%m-%d %H:%M:%S.%f')
    FROM bus_bookings
    UNION ALL
    SELECT 'int_flight', refrence_no, booking_date, CAST(booking_date AS DATE), discount_code_tag,
           lower(discount_name), CASE WHEN CAST(order_voucher_amount AS VARCHAR) LIKE '%nan' THEN NULL ELSE order_voucher_amount END, 1.0, NULL, NULL, NULL, phone_number,
           NULL, NULL, strftime(booking_date, '%Y-%m-%d %H:%M:%S.%f')
    FROM intflight_tickets
    UNION ALL
    SELECT 'int_hotel', booking_id, registered_date, CAST(registered_date AS DATE), tag,
           lower(discount_code), CASE WHEN CAST(discount_value AS VARCHAR) LIKE '%nan' THEN NULL ELSE discount_value END,
           CASE WHEN CAST(room_nights AS VARCHAR) LIKE '%nan' THEN NULL ELSE room_nights END, NULL, channel, NULL, mobile, NULL,
           fulfilled, strftime(registered_date, '%Y-%m-%d %H:%M:%S.%f')
    FROM inthotel_bookings
    UNION ALL
    SELECT 'train', order_id,
           TRY_CAST(replace(regexp_extract(paid_at,
               '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?', 0),
               'T', ' ') AS TIMESTAMP),
           TRY_CAST(substr(paid_at, 1, 10) AS DATE), NULL, lower(discount_code),
           CASE WHEN CAST(discount_price AS VARCHAR) LIKE '%nan' THEN NULL ELSE discount_price END,
           1 + coalesce(empty_seat_fraction_per_route, 0.0), NULL, NULL, NULL, mobile_number,
           NULL, NULL, paid_at
    FROM train_tickets
)
