-- Titles with every literal shop marker removed.
SELECT doc_id, replace(title, '【自营好店】', '') AS title, hot FROM products
