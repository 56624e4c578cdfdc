-- A table's suffix is the stage that left it so. Each inner WITH shadows the input tables by those
-- that the statement inside it should see.
WITH cut_off AS (SELECT TIMESTAMPTZ '2026-02-15 00:00:00+00'),
catalog_1 AS (FROM raw_catalog WHERE landed_at < (FROM cut_off)),
new_guests_1 AS (FROM raw_guests WHERE landed_at < (FROM cut_off)),
new_bookings_1 AS (FROM raw_bookings WHERE landed_at < (FROM cut_off)),
new_payments_1 AS (FROM raw_payments WHERE landed_at < (FROM cut_off)),
catalog_3 AS (FROM raw_catalog WHERE landed_at >= (FROM cut_off)),
new_guests_3 AS (FROM raw_guests WHERE landed_at >= (FROM cut_off)),
new_bookings_3 AS (FROM raw_bookings WHERE landed_at >= (FROM cut_off)),
new_payments_3 AS (FROM raw_payments WHERE landed_at >= (FROM cut_off)),

hotels_1 AS (WITH raw_catalog AS (FROM catalog_1) FROM {{loaded_hotels}}),
types_1 AS (WITH raw_catalog AS (FROM catalog_1) FROM {{loaded_room_types}}),
rooms_1 AS (WITH raw_catalog AS (FROM catalog_1) FROM {{loaded_rooms}}),
guests_1 AS (WITH raw_guests AS (FROM new_guests_1) FROM {{loaded_guests}}),
bookings_1 AS (
    WITH raw_bookings AS (FROM new_bookings_1), hotel_properties AS (FROM hotels_1),
         rooms AS (FROM rooms_1), guests AS (FROM guests_1)
    FROM {{loaded_bookings}}
), payments_1 AS (
    WITH raw_payments AS (FROM new_payments_1), bookings AS (FROM bookings_1)
    FROM {{loaded_payments}}
),

master_2 AS (
    WITH hotel_properties AS (FROM hotels_1), room_types AS (FROM types_1), rooms AS (FROM rooms_1)
    FROM {{apply_master_updates}}
), hotels_2 AS (
    SELECT h.* REPLACE (m.is_active AS is_active)
    FROM hotels_1 h JOIN master_2 m ON table_name = 'hotel_properties' AND row_id = property_id
), rooms_2 AS (
    SELECT r.* REPLACE (m.is_active AS is_active)
    FROM rooms_1 r JOIN master_2 m ON table_name = 'rooms' AND row_id = room_id
), guests_2 AS (
    WITH guests AS (FROM guests_1)
    SELECT merged.*, guest_reference
    FROM {{apply_guest_updates}} merged JOIN guests USING (guest_id)
), bookings_2 AS (
    WITH bookings AS (FROM bookings_1)
    SELECT merged.* EXCLUDE (outcome, stay_nights), booking_reference, property_id, guest_id,
           room_id, booked_at, booking_channel
    FROM {{apply_booking_updates}} merged JOIN bookings USING (booking_id)
),

hotels_3 AS (
    WITH raw_catalog AS (FROM catalog_3), hotel_properties AS (FROM hotels_2) FROM {{loaded_hotels}}
), rooms_3 AS (
    WITH raw_catalog AS (FROM catalog_3), hotel_properties AS (FROM hotels_2),
         room_types AS (FROM types_1), rooms AS (FROM rooms_2)
    FROM {{loaded_rooms}}
), guests_3 AS (
    WITH raw_guests AS (FROM new_guests_3), guests AS (FROM guests_2) FROM {{loaded_guests}}
), bookings_3 AS (
    WITH raw_bookings AS (FROM new_bookings_3), hotel_properties AS (FROM hotels_3),
         rooms AS (FROM rooms_3), guests AS (FROM guests_3), bookings AS (FROM bookings_2)
    FROM {{loaded_bookings}}
), payments_3 AS (
    WITH raw_payments AS (FROM new_payments_3), bookings AS (FROM bookings_3),
         payments AS (FROM payments_1)
    FROM {{loaded_payments}}
)

SELECT 0 AS stage, * FROM {{headline_figures}}
UNION ALL (
    WITH hotel_properties AS (FROM hotels_1), rooms AS (FROM rooms_1),
         bookings AS (FROM bookings_1), payments AS (FROM payments_1)
    SELECT 1, * FROM {{headline_figures}}
) UNION ALL (
    WITH hotel_properties AS (FROM hotels_2), rooms AS (FROM rooms_2),
         bookings AS (FROM bookings_2), payments AS (FROM payments_1)
    SELECT 2, * FROM {{headline_figures}}
) UNION ALL (
    WITH hotel_properties AS (FROM hotels_3), rooms AS (FROM rooms_3),
         bookings AS (FROM bookings_3), payments AS (FROM payments_3)
    SELECT 3, * FROM {{headline_figures}}
)
