-- Per workbook sheet: data rows and the missing, unexpected and repeated headers.
WITH expected AS (
    SELECT unnest(['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer_ID', 'Country']) AS name,
        generate_subscripts(['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer_ID', 'Country'], 1) AS i
),
sheets AS (SELECT DISTINCT workbook, sheet FROM workbook_cells),
headers AS (
    SELECT workbook, sheet, replace(trim(coalesce(text, CAST(number AS VARCHAR)), {ws}), ' ', '_') AS name, count(*) AS n
    FROM workbook_cells WHERE row_num = 1 GROUP BY 1, 2, 3
),
rows_ AS (SELECT workbook, sheet, count(DISTINCT row_num) AS data_rows FROM workbook_cells WHERE row_num > 1 GROUP BY 1, 2),
missing AS (
    SELECT s.workbook, s.sheet, string_agg(e.name, ',' ORDER BY e.i) AS missing
    FROM sheets s CROSS JOIN expected e
    WHERE NOT EXISTS (SELECT 1 FROM headers h WHERE h.workbook = s.workbook AND h.sheet = s.sheet AND h.name = e.name)
    GROUP BY 1, 2
),
unexpected AS (
    SELECT workbook, sheet, string_agg(name, ',' ORDER BY name) AS unexpected FROM headers
    WHERE name NOT IN (SELECT name FROM expected) GROUP BY 1, 2
),
repeated AS (SELECT workbook, sheet, string_agg(name, ',' ORDER BY name) AS repeated FROM headers WHERE n > 1 GROUP BY 1, 2)
SELECT s.workbook, s.sheet, coalesce(r.data_rows, 0) AS data_rows,
    coalesce(m.missing, '') AS missing, coalesce(u.unexpected, '') AS unexpected, coalesce(p.repeated, '') AS repeated,
    coalesce(m.missing, '') = '' AND coalesce(u.unexpected, '') = '' AND coalesce(p.repeated, '') = '' AS valid
FROM sheets s
LEFT JOIN rows_ r USING (workbook, sheet)
LEFT JOIN missing m USING (workbook, sheet)
LEFT JOIN unexpected u USING (workbook, sheet)
LEFT JOIN repeated p USING (workbook, sheet)
