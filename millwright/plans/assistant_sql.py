"""DuckDB SQL equivalents of the queries over manuals and chat messages."""

from millwright.assistant.routing import CAPABILITY, CLOSING, DOMAIN_TERMS, GREETING
from millwright.columns import CSV_HEADERS, MEASUREMENTS
from millwright.plans.common_sql import (
    WHITESPACE_CHARS,
    finite_or_null,
    strip_whitespace,
)

_HEADING_PATTERN = f"^#{{1,6}}[{WHITESPACE_CHARS}]+[^{WHITESPACE_CHARS}]"
_SECTION_BODY = strip_whitespace(
    "string_agg(line, chr(10) ORDER BY line_no) FILTER (name IS NULL)"
)

_SECTIONS_CTE = rf"""
manual_lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_name, regexp_split_to_array({strip_whitespace("file_text")}, '\r\n|\r|\n') AS parts
          FROM manual_files WHERE ends_with(file_name, '.md'))),
marked AS (
    SELECT *, count(name) OVER (PARTITION BY file_name ORDER BY line_no) AS heading_no
    FROM (SELECT *, CASE WHEN regexp_matches(line, '{_HEADING_PATTERN}') THEN {strip_whitespace("ltrim(line, chr(35))")} END AS name
          FROM manual_lines)),
documents AS (
    SELECT file_name, max(heading_no) AS headings,
           coalesce(first(name ORDER BY line_no) FILTER (name IS NOT NULL AND line[2] <> '#'),
                    array_to_string(list_transform(
                        regexp_extract_all(replace(file_name[:-4], '_', ' '), '\pL+|\PL+'),
                        lambda run: upper(run[1]) || lower(run[2:])), '')) AS document_title
    FROM marked GROUP BY file_name),
sections AS (
    SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY heading_no))::INT AS section_no,
           document_title, coalesce(section, document_title) AS section, section_text
    FROM (SELECT file_name, heading_no, max(name) AS section, {_SECTION_BODY} AS section_text
          FROM marked GROUP BY file_name, heading_no)
    JOIN documents USING (file_name)
    WHERE section_text <> '' AND (heading_no > 0 OR headings = 0))"""

_SPLIT_POSITION = (
    "coalesce(nullif(length(regexp_extract(piece[:1200], '(?s)^.* ')), 0), 1200)"
)
_EXTENDED_CHUNK = "if(piece = '', todo[1], piece || chr(10) || chr(10) || todo[1])"
_IS_CHUNK_COMPLETE = (
    f"piece <> '' AND (len(todo) = 0 OR length({_EXTENDED_CHUNK}) > 1200)"
)

# Each recursive step splits the current chunk, emits it, or appends the next paragraph to it.
_CHUNKS_CTE = rf"""{_SECTIONS_CTE},
packing (file_name, section_no, step, piece, todo, emitted) AS (
    SELECT file_name, section_no, 0, '',
           if(length(section_text) <= 1200, [section_text],
              regexp_split_to_array(section_text, '[{WHITESPACE_CHARS}]*\n[{WHITESPACE_CHARS}]*\n[{WHITESPACE_CHARS}]*')), NULL::VARCHAR
    FROM sections
    UNION ALL
    SELECT file_name, section_no, step + 1,
           CASE WHEN length(piece) > 1200 THEN {strip_whitespace(f"piece[{_SPLIT_POSITION} + 1:]")}
                WHEN {_IS_CHUNK_COMPLETE} THEN '' ELSE {_EXTENDED_CHUNK} END,
           if(length(piece) > 1200 OR {_IS_CHUNK_COMPLETE}, todo, todo[2:]),
           CASE WHEN length(piece) > 1200 THEN {strip_whitespace(f"piece[:{_SPLIT_POSITION}]")} WHEN {_IS_CHUNK_COMPLETE} THEN piece END
    FROM packing WHERE piece <> '' OR len(todo) > 0),
chunks AS (
    SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY section_no, step))::INT AS chunk_no,
           document_title, section, emitted AS chunk_text,
           document_title || ' - ' || section || ' (' || file_name || ')' AS citation
    FROM packing JOIN sections USING (file_name, section_no) WHERE emitted IS NOT NULL)"""


def _tokenize(text_expr: str) -> str:
    return rf"regexp_extract_all(lower({text_expr}), '[\pL\pN_]{{2,}}')"


def _count_terms(table: str, key: str, text_expr: str) -> str:
    return f"""
    SELECT {key}, term, count(*)::INT AS term_count
    FROM (SELECT {key}, unnest([word, word || ' ' || lead(word) OVER (PARTITION BY {key} ORDER BY place)]) AS term
          FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
                FROM (SELECT {key}, {_tokenize(text_expr)} AS words FROM {table}))
          ANTI JOIN stop_words USING (word))
    WHERE term IS NOT NULL GROUP BY ALL"""


def _extract_failure_modes(table: str, key: str, text_expr: str) -> str:
    matched_modes = (
        f"list_intersect({_tokenize(text_expr)}, ['twf', 'hdf', 'pwf', 'osf', 'rnf'])"
    )
    return f"SELECT {key}, unnest({matched_modes}) AS failure_mode FROM {table}"


_CHUNK_KEY = "file_name, chunk_no"

INDEX_CTE = f"""{_CHUNKS_CTE},
chunk_terms AS ({_count_terms("chunks", _CHUNK_KEY, "concat_ws(chr(10), document_title, section, chunk_text)")}),
vocabulary AS (
    SELECT term, len(string_split(term, ' '))::INT AS words, count(*) AS chunk_count,
           sum(term_count)::BIGINT AS occurrences,
           1 + ln((1 + (SELECT count(*) FROM chunks)) / (1 + count(*))) AS idf
    FROM chunk_terms GROUP BY term),
postings AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {_CHUNK_KEY})) AS weight
    FROM (SELECT chunk_terms.*, (1 + ln(term_count)) * idf AS raw FROM chunk_terms JOIN vocabulary USING (term)))"""


def _to_duckdb_regex(pattern: str) -> str:
    return "(?i)" + pattern.replace(r"\s", f"[{WHITESPACE_CHARS}]").replace("*+", "*")


_MESSAGES_CTE = f"""messages AS (
    SELECT *, CASE WHEN regexp_full_match(question, '{_to_duckdb_regex(GREETING)}') THEN 'greeting'
                   WHEN regexp_full_match(question, '{_to_duckdb_regex(CLOSING)}') THEN 'closing'
                   WHEN regexp_matches(question, '{_to_duckdb_regex(CAPABILITY)}') THEN 'capability'
                   WHEN regexp_matches(lower(question), '{"|".join(DOMAIN_TERMS)}') THEN 'domain'
                   WHEN len(regexp_split_to_array(question, '[{WHITESPACE_CHARS}]+')) <= 3 THEN 'ambiguous'
                   ELSE 'unrelated' END AS route
    FROM (SELECT DISTINCT *, coalesce({strip_whitespace("message_text")}, '') AS question FROM chat_messages))"""

_HITS_CTE = f"""{INDEX_CTE}, {_MESSAGES_CTE},
asked AS (
    SELECT message_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY message_id)) AS asked_weight
    FROM (SELECT message_id, term, (1 + ln(term_count)) * idf AS raw
          FROM ({_count_terms("messages", "message_id", "question")}) JOIN vocabulary USING (term))),
scores AS (
    SELECT message_id, {_CHUNK_KEY}, sum(part) AS score
    FROM (SELECT message_id, {_CHUNK_KEY}, asked_weight * weight AS part FROM asked JOIN postings USING (term)
          UNION ALL
          SELECT message_id, {_CHUNK_KEY}, 0.3 FROM ({_extract_failure_modes("messages", "message_id", "question")})
          JOIN ({_extract_failure_modes("chunks", _CHUNK_KEY, "document_title || ' ' || section")}) USING (failure_mode))
    GROUP BY ALL),
hits AS (
    SELECT * FROM (
        SELECT *, (row_number() OVER (PARTITION BY message_id ORDER BY round(score, 9) DESC, {_CHUNK_KEY}))::INT
                      AS hit_rank
        FROM scores WHERE round(score, 9) >= 0.08 QUALIFY hit_rank <= 4)
    JOIN chunks USING ({_CHUNK_KEY})),
searched AS (SELECT * FROM messages WHERE route = 'domain' AND length(question) <= 1500)"""

MARKDOWN_SECTIONS = f"WITH {_SECTIONS_CTE} SELECT * FROM sections"

CHUNK_DOCUMENTS = f"WITH RECURSIVE {_CHUNKS_CTE} SELECT * FROM chunks"

INDEX_VOCABULARY = f"WITH RECURSIVE {INDEX_CTE} SELECT * FROM vocabulary"

BUILD_KNOWLEDGE_INDEX = f"WITH RECURSIVE {INDEX_CTE} SELECT {_CHUNK_KEY}, term, term_count, weight FROM postings"

RETRIEVE_PASSAGES = f"WITH RECURSIVE {_HITS_CTE} SELECT message_id, hit_rank, {_CHUNK_KEY}, citation, score FROM hits"

ROUTE_MESSAGES = f"WITH {_MESSAGES_CTE} SELECT message_id, route FROM messages"

ANSWER_EVIDENCE = f"""
WITH RECURSIVE {_HITS_CTE},
found AS (
    SELECT message_id, list(citation ORDER BY hit_rank) AS cited,
           string_agg('**' || section || '**: ' || regexp_replace(chunk_text, '[{WHITESPACE_CHARS}]+', ' ', 'g'),
                      chr(10) || chr(10) ORDER BY hit_rank) FILTER (hit_rank <= 2) AS evidence
    FROM hits SEMI JOIN searched USING (message_id) GROUP BY message_id)
SELECT message_id, session_id,
       CASE WHEN evidence IS NOT NULL THEN 'retrieval-only'
            WHEN route = 'domain' OR length(question) NOT BETWEEN 1 AND 1500 THEN 'no-answer'
            WHEN route = 'ambiguous' THEN 'clarify' ELSE route END AS mode,
       mode = 'no-answer' AS no_answer,
       coalesce(list_filter(cited, lambda citation, place: list_position(cited, citation) = place), [])
           AS citations,
       evidence
FROM messages LEFT JOIN found USING (message_id)"""

KNOWLEDGE_GAPS = f"""
WITH RECURSIVE {_HITS_CTE}
SELECT regexp_replace(lower(question), '[{WHITESPACE_CHARS}]+', ' ', 'g') AS question, count(*) AS times_asked,
       count(DISTINCT session_id) AS sessions, min(sent_at) AS first_asked, max(sent_at) AS last_asked
FROM searched ANTI JOIN hits USING (message_id) GROUP BY 1"""


def _to_decimal(expr: str) -> str:
    return f"({finite_or_null(expr)})::VARCHAR::DECIMAL(38, 20)"


_INPUT_LINES = ", ".join(
    f"'- input - {CSV_HEADERS[name]}: ' || round({_to_decimal(name)}, 1)"
    for name in MEASUREMENTS
)

PREDICTION_CONTEXT = f"""
WITH requests AS (
    SELECT * FROM scoring_requests
    QUALIFY row_number() OVER (PARTITION BY session_id, requested_at ORDER BY request_id DESC) = 1),
shown AS (SELECT DISTINCT message_id, session_id, sent_at, prediction.* FROM chat_messages)
SELECT message_id, request_id,
       CASE WHEN model_name IS NOT NULL AND isfinite(failure_probability) AND isfinite(threshold)
            THEN concat_ws(chr(10), 'Current project prediction (context only, not a diagnosis):',
                 '- model: ' || model_name,
                 '- failure probability: ' || round({_to_decimal("failure_probability")} * 100, 2) || '%',
                 '- decision threshold: ' || round({_to_decimal("threshold")}, 3),
                 '- project classification: ' || if(failure_probability >= threshold, 'Failure Risk', 'Normal'),
                 '- input - Type: ' || product_type, {_INPUT_LINES})
            ELSE 'No current model prediction was supplied.' END AS context
FROM shown ASOF LEFT JOIN requests ON shown.session_id = requests.session_id AND sent_at >= requested_at"""

ASSEMBLE_PROMPTS = f"""
WITH RECURSIVE {_HITS_CTE}, contexts AS ({PREDICTION_CONTEXT})
SELECT message_id, count(*)::INT AS source_count,
       concat_ws(chr(10), 'User question:', question, '', context, '', 'Retrieved project context:',
                 string_agg('[Source ' || hit_rank || ': ' || citation || ']' || chr(10) || chunk_text,
                            chr(10) || chr(10) ORDER BY hit_rank)) AS prompt
FROM searched JOIN hits USING (message_id) JOIN contexts USING (message_id)
GROUP BY message_id, question, context"""
