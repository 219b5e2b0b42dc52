"""DuckDB SQL for note sentences and sections. Mentions have no query because DuckDB regexes lack lookbehind."""

_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(13)"

_SENTENCES = rf"""(
    SELECT note_id, note_type, (generate_subscripts(sentences, 1) - 1)::INT AS sentence_no,
           unnest(sentences) AS sentence
    FROM (SELECT *, [trim(piece, {_WHITESPACE_CHARS})
                     FOR piece IN regexp_extract_all(text, '(?s).*?(?:[.!?][ \t\r\n]|$)')
                     IF trim(piece, {_WHITESPACE_CHARS}) <> ''] AS sentences
          FROM clinical_notes))"""

NOTE_SENTENCES = f"SELECT note_id, sentence_no, sentence FROM {_SENTENCES}"

NOTE_SECTIONS = f"""
    SELECT note_id, note_type, sentence_no, trim(split_part(sentence, ':', 1), {_WHITESPACE_CHARS}) AS section,
           trim(regexp_replace(sentence, '^[^:]*:', ''), {_WHITESPACE_CHARS}) AS text
    FROM {_SENTENCES} WHERE regexp_matches(sentence, '^[^ ]*:')"""

NOTES_WITH_ADMISSION = """
    WITH placed AS (
        SELECT n.* REPLACE (coalesce(n.hadm_id, (
            SELECT a.hadm_id FROM admissions a
            WHERE a.subject_id = n.subject_id AND n.charttime::DATE BETWEEN admittime::DATE AND dischtime::DATE
            ORDER BY admittime::DATE DESC, a.hadm_id LIMIT 1)) AS hadm_id)
        FROM clinical_notes n)
    SELECT hadm_id, note_id, note_type, floor((epoch_us(charttime) - epoch_us(admittime)) / 1e6)::BIGINT, text
    FROM placed JOIN admissions USING (hadm_id) ORDER BY charttime, note_id"""
