-- Adds the list of broken guest rules to a relation named checked.
SELECT *, list_filter([
    if(guest_reference NOT SIMILAR TO 'GST-[A-Z0-9-]+', 'guest_reference_format', NULL),
    if(country_code NOT SIMILAR TO '[A-Z]{2}', 'guest_country_code_format', NULL),
    if(email NOT SIMILAR TO '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', 'guest_email_format',
        NULL)
], lambda rule: rule IS NOT NULL) AS broken
FROM checked
