-- The streamed page ends up as the batch build's.
-- uses: wealth_holdings
SELECT * FROM wealth_holdings
