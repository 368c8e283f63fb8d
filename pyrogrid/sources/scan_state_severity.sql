WITH
-- include: _states
SELECT * FROM states
