WITH
-- include: _fetches
SELECT * FROM hourly
