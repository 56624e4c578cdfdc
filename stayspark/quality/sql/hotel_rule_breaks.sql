-- Adds the list of broken hotel rules to a relation named checked.
SELECT *, list_filter([
    if(property_code NOT SIMILAR TO '[A-Z0-9_-]+', 'property_code_format', NULL),
    if(country_code NOT SIMILAR TO '[A-Z]{2}', 'country_code_format', NULL),
    if(currency_code NOT SIMILAR TO '[A-Z]{3}', 'currency_code_format', NULL)
], lambda rule: rule IS NOT NULL) AS broken
FROM checked
