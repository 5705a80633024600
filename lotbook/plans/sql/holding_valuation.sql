-- Admitted lots summed per holding and sync.
-- uses: summed_lots
SELECT * EXCLUDE (inherited) REPLACE (unit_price::TEXT::DOUBLE AS unit_price) FROM summed_lots
