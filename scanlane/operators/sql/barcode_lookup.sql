-- Each distinct barcode scan resolved to the product with the smallest id among matches.
WITH reqs AS (SELECT DISTINCT request_id, path_param AS barcode FROM api_requests
              WHERE route = 'GET /api/products/barcode/:barcode'),
     hits AS (SELECT r.request_id, p.id, p.code, p.name, p.price, p.in_stock,
                     ROW_NUMBER() OVER (PARTITION BY r.request_id ORDER BY p.id) AS k
              FROM reqs r JOIN products p ON lower(rtrim(p.barcode, ' ')) = lower(rtrim(r.barcode, ' ')))
SELECT r.request_id, r.barcode, h.id IS NOT NULL AS found, h.id, h.code, h.name, h.price, h.in_stock
FROM reqs r LEFT JOIN hits h ON h.request_id = r.request_id AND h.k = 1
