-- The customers whose forecast bill is finite and not negative.
-- uses: first_accounts
SELECT id, forecast_bill AS bill FROM first_accounts WHERE isfinite(forecast_bill) AND forecast_bill >= 0
