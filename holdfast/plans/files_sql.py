"""DuckDB reference queries for the file output jobs."""


def _to_latin_1_sql(column_names: str) -> str:
    return ", ".join(
        rf"nullif(regexp_replace({name}, '[^\x00-\xff]', '?', 'g'), '') AS {name}"
        for name in column_names.split()
    )


FEATURE_CSV_ROUND_TRIP = f"""
SELECT line_no, {_to_latin_1_sql("product_family product_group parent_id child_id")}, month_start,
       {_to_latin_1_sql("account_manager company_size sector employee_count turnover")},
       arr, discount_pct, l24m_nps_change, l12m_flag_escalation, any_churn
FROM feature_export
"""

NEXT_OUTPUT_VERSIONS = """
WITH parsed AS (
    SELECT folder, file_name,
           regexp_extract(file_name, '(?s)^(?:[0-9]{6} (.+) |(.+)_)v([0-9]{1,9})[.]csv$', ['a', 'b', 'n']) AS parts
    FROM export_files WHERE suffix(file_name, '.csv')
), named AS (
    SELECT folder, file_name, nullif(parts.n, '')::BIGINT AS version,
           if(version IS NULL, left(file_name, -4), parts.a || parts.b) AS stem
    FROM parsed
)
SELECT folder, stem, count(version) AS versioned_files, max(version) AS latest_version,
       first(file_name ORDER BY version DESC, file_name DESC) FILTER (version IS NOT NULL) AS latest_file,
       '210815 ' || stem || ' v' || (coalesce(latest_version, 0) + 1) || '.csv' AS next_name
FROM named GROUP BY folder, stem
"""

PUBLISHED_VERSIONS = """
SELECT strftime(make_timestamp(epoch_us(scored_at)), '%y%m%d') || ' scores v' || dense_rank() OVER (ORDER BY scored_at)
           AS output_name, row_id, month_start, arr, churn_probability
FROM hcm_scores
UNION ALL
SELECT 'scores', row_id, month_start, arr, churn_probability FROM hcm_scores
WHERE scored_at = (SELECT max(scored_at) FROM hcm_scores)
"""

SERVED_EXTRACTS = """
SELECT request_no, month_start, served_from, product_division, count(*) AS row_count, sum(arr) AS arr
FROM (VALUES (1, 'source', 'HCM'), (2, 'copy', 'HCM'), (3, 'source', 'Schools'), (4, 'copy', 'Schools'))
    served(request_no, served_from, product_division)
JOIN revenue_ledger USING (product_division) GROUP BY ALL
"""
