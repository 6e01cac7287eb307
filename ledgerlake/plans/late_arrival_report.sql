-- Lines more than a day behind the newest invoice time landed before them in their sheet.
WITH valid AS (
    SELECT source_pos, Invoice, source_sheet, InvoiceDate
    FROM retail_raw
    WHERE InvoiceDate >= TIMESTAMP '2009-12-01 00:00:00' AND InvoiceDate < TIMESTAMP '2011-12-10 00:00:00'
),
marked AS (
    SELECT *, max(InvoiceDate) OVER (
        PARTITION BY source_sheet ORDER BY source_pos RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS watermark
    FROM valid
)
SELECT source_pos, Invoice, source_sheet, InvoiceDate, watermark,
    (epoch_us(watermark) - epoch_us(InvoiceDate)) / 3600000000.0 AS delay_hours
FROM marked
WHERE (epoch_us(watermark) - epoch_us(InvoiceDate)) / 3600000000.0 > 24
