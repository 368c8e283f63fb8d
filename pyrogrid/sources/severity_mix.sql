WITH
-- include: _states
SELECT c.severity_class, CAST(c.class_rank AS INTEGER) AS class_rank, count(s.state) AS states FROM (VALUES ('Low', 1), ('Moderate', 2), ('High', 3), ('Critical', 4)) c(severity_class, class_rank) LEFT JOIN chosen s ON s.severity_class = c.severity_class GROUP BY c.severity_class, c.class_rank
