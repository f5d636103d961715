SELECT *, shared_members / (members_a + members_b - shared_members) AS jaccard
FROM $shared_members
WHERE shared_members >= 3 AND jaccard >= 0.1::DOUBLE
