WITH
-- include: _states
SELECT * FROM chosen
