CASE priority WHEN 'HIGH' THEN '2-4 hours' WHEN 'MEDIUM' THEN '1-2 business days'
    WHEN 'NORMAL' THEN '2-3 business days' END
