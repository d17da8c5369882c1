"""Independent DuckDB SQL reference implementations of the modelling queries that need no fitted model."""

from lapsecast.features.sql import matrix_sql_at_cutoffs

CLASS_BALANCE = f"""
SELECT cutoff_date, count(user_id) AS n_students, count(*) FILTER (is_dropout = 1) AS n_dropouts,
       n_students - n_dropouts AS n_active, n_dropouts / nullif(n_students, 0) AS dropout_rate,
       n_active / greatest(n_dropouts, 1) AS pos_weight,
       n_students / nullif(2 * n_dropouts, 0) AS balanced_dropout_weight,
       n_students / nullif(2 * n_active, 0) AS balanced_active_weight
FROM (VALUES (DATE '2025-06-09'), (DATE '2025-06-16'), (DATE '2025-06-22')) cutoffs(cutoff_date)
LEFT JOIN ({matrix_sql_at_cutoffs("2025-06-09", "2025-06-16", "2025-06-22")}) ON cutoff = cutoff_date
GROUP BY cutoff_date
"""

PROMOTION_HISTORY = """
WITH RECURSIVE numbered AS (
    SELECT row_number() OVER (ORDER BY version) AS turn, version, cv_f1_mean FROM model_versions
), replay AS (
    SELECT *, NULL::BIGINT AS incumbent_version, NULL::DOUBLE AS incumbent_f1, true AS promoted
    FROM numbered WHERE turn = 1
    UNION ALL
    SELECT *, incumbent_f1 IS NULL OR coalesce(cv_f1_mean > incumbent_f1, false)
    FROM (SELECT n.*, if(r.promoted, r.version, r.incumbent_version) AS incumbent_version,
                 if(r.promoted, r.cv_f1_mean, r.incumbent_f1) AS incumbent_f1
          FROM replay r JOIN numbered n ON n.turn = r.turn + 1)
)
SELECT * EXCLUDE (turn),
       CASE WHEN version = (SELECT max(version) FROM replay WHERE promoted) THEN 'Production'
            WHEN promoted THEN 'Archived' ELSE 'None' END AS stage
FROM replay
"""

CHAMPION = (
    "SELECT * FROM model_versions ORDER BY cv_f1_mean DESC NULLS LAST, version LIMIT 1"
)
