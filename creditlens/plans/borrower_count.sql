-- Distinct borrowers.
SELECT count(DISTINCT uid) AS n_user
FROM loans
