WITH
-- include: _clean

SELECT * FROM clean
