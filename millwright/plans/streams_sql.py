"""DuckDB SQL for the expected output of each streaming query after all input is processed."""

from millwright.columns import LABELS, MEASUREMENTS
from millwright.plans.assistant_sql import ANSWER_EVIDENCE, INDEX_CTE
from millwright.plans.common_sql import expand_template, percent
from millwright.plans.intake_sql import CLEANED_LINES_CTE
from millwright.plans.store_sql import FAILURE_RATE_BY_TYPE

STREAM_CLEAN_READINGS = f"""
WITH {CLEANED_LINES_CTE}
SELECT DISTINCT udi, product_id, product_type, {expand_template("@", MEASUREMENTS)}, {expand_template("@::INT AS @", LABELS)}
FROM lines WHERE len(reasons) = 0"""

STREAM_DAILY_QUALITY = f"""
WITH {CLEANED_LINES_CTE}
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS line_count,
       count(*) FILTER (len(reasons) > 0) AS invalid_lines,
       count(*) FILTER (len(reasons) = 0 AND machine_failure = 1) AS failures,
       {percent("failures", "line_count - invalid_lines")} AS failure_rate_pct
FROM (SELECT DISTINCT * FROM lines) GROUP BY export_day"""

STREAM_FAILURE_RATE_BY_TYPE = FAILURE_RATE_BY_TYPE

STREAM_ANSWER_QUESTIONS = ANSWER_EVIDENCE

STREAM_INDEX_REFRESH = f"""
WITH RECURSIVE {INDEX_CTE}
SELECT file_name, chunk_no, citation, count(term)::INT AS distinct_terms,
       coalesce(sqrt(sum(raw * raw)), 0) AS vector_length
FROM chunks LEFT JOIN postings USING (file_name, chunk_no) GROUP BY ALL"""
