WITH
-- include: _fetches
SELECT * FROM periods
