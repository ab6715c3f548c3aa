-- uses: cohort_overlaps
SELECT cohort_a, cohort_b, n_shared, size_a - n_shared AS only_a, size_b - n_shared AS only_b
FROM cohort_overlaps
WHERE n_shared >= 0.8 * (size_a + size_b - n_shared)
