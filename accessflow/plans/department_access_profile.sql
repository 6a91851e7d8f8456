WITH p AS (SELECT DISTINCT ExternalId, PrimaryContract.Department.ExternalId AS department FROM persons
           WHERE PrimaryContract.Department.ExternalId <> ''),
h AS (SELECT DISTINCT ExternalId, department, id_group FROM p JOIN users ON lower(ExternalId) = lower(Dummy2) AND Dummy2 <> ''
      JOIN users_groups USING (id_user)),
d AS (SELECT department, id_group, count(*) AS holders FROM h GROUP BY ALL),
n AS (SELECT department, count(*) AS people FROM p GROUP BY 1),
g AS (SELECT id_group, count(*) / (SELECT count(*) FROM p) AS overall_share FROM h GROUP BY 1)
SELECT department, id_group, holders, people, holders / people AS share, overall_share
FROM d JOIN n USING (department) JOIN g USING (id_group)
