-- The staged lines with the month whose partition holds them.
SELECT *, strftime(invoice_date, '%Y-%m') AS invoice_month FROM ({stage_warehouse})
