-- Workbook cells folded into one raw line per sheet row, columns matched by header name.
WITH headers AS (
    SELECT workbook, sheet, col_num,
        replace(trim(coalesce(text, CAST(number AS VARCHAR)), {ws}), ' ', '_') AS name
    FROM workbook_cells WHERE row_num = 1
),
names AS (
    SELECT workbook, sheet, name, min(col_num) AS col_num FROM headers
    WHERE name IN ('Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer_ID', 'Country')
    GROUP BY 1, 2, 3
),
cells AS (
    SELECT c.*, n.name,
        CASE WHEN c.kind = 's' THEN c.text
             WHEN c.kind IN ('n', 'd') THEN CASE WHEN c.number = floor(c.number) AND abs(c.number) < 1e18
                  THEN CAST(CAST(c.number AS BIGINT) AS VARCHAR) ELSE CAST(c.number AS VARCHAR) END END AS as_text,
        CASE WHEN c.kind IN ('n', 'd') THEN c.number WHEN c.kind = 's' THEN TRY_CAST(c.text AS DOUBLE) END AS as_number,
        CASE WHEN c.kind IN ('n', 'd') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(c.number * 86400) AS BIGINT)) END AS as_time
    FROM workbook_cells c LEFT JOIN names n USING (workbook, sheet, col_num)
    WHERE c.row_num > 1
)
SELECT
    max(as_text) FILTER (WHERE name = 'Invoice') AS Invoice,
    max(as_text) FILTER (WHERE name = 'StockCode') AS StockCode,
    max(as_text) FILTER (WHERE name = 'Description') AS Description,
    CAST(trunc(max(as_number) FILTER (WHERE name = 'Quantity')) AS BIGINT) AS Quantity,
    max(as_time) FILTER (WHERE name = 'InvoiceDate') AS InvoiceDate,
    max(as_number) FILTER (WHERE name = 'Price') AS Price,
    max(as_number) FILTER (WHERE name = 'Customer_ID') AS Customer_ID,
    max(as_text) FILTER (WHERE name = 'Country') AS Country,
    sheet AS source_sheet,
    workbook AS source_file,
    row_num AS source_row
FROM cells
GROUP BY workbook, sheet, row_num
