-- Adds the list of broken booking rules to a relation named checked.
SELECT *, list_filter([
    if(booking_reference NOT SIMILAR TO 'BKG-[A-Z0-9-]+', 'booking_reference_format', NULL),
    if(booking_status NOT IN ('pending', 'confirmed', 'checked_in', 'checked_out', 'cancelled',
                              'no_show'), 'booking_status', NULL),
    if(booking_channel NOT IN ('direct', 'website', 'ota', 'corporate', 'walk_in', 'travel_agent'),
       'booking_channel', NULL),
    if(check_out_date <= check_in_date, 'booking_dates', NULL),
    if(adults_count NOT BETWEEN 1 AND 10 OR children_count NOT BETWEEN 0 AND 10,
       'guest_counts', NULL),
    if(currency_code NOT SIMILAR TO '[A-Z]{3}', 'currency_code_format', NULL),
    if(agreed_nightly_rate < 0, 'agreed_nightly_rate', NULL),
    if((booking_status IN ('cancelled', 'no_show')) = (cancelled_at IS NULL),
       'cancellation_details', NULL)
], lambda rule: rule IS NOT NULL) AS broken
FROM checked
