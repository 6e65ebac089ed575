-- The day for which the forecast is made.
SELECT DATE '2025-04-21' AS today
