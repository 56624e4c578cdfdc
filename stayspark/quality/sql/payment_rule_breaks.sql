-- Adds the list of broken payment rules to a relation named checked.
SELECT *, list_filter([
    if(payment_reference NOT SIMILAR TO 'PAY-[A-Z0-9-]+', 'payment_reference_format', NULL),
    if(payment_type NOT IN ('deposit', 'balance', 'refund', 'fee'), 'payment_type', NULL),
    if(payment_method NOT IN ('credit_card', 'debit_card', 'bank_transfer', 'cash', 'online_wallet',
                              'voucher'), 'payment_method', NULL),
    if(payment_status NOT IN ('pending', 'authorized', 'captured', 'failed', 'refunded', 'voided'),
       'payment_status', NULL),
    if(amount <= 0, 'payment_amount', NULL),
    if(currency_code NOT SIMILAR TO '[A-Z]{3}', 'payment_currency_code', NULL)
], lambda rule: rule IS NOT NULL) AS broken
FROM checked
