"""DuckDB reference queries for the code lookup jobs."""

DESCRIBE_CODED_EVENTS = """
    SELECT 'COND' AS modality, subject_id, hadm_id, icd_code AS code, e.icd_version, title
    FROM diagnoses_icd e JOIN code_lookup d ON kind = 'diagnosis' AND code = icd_code AND d.icd_version = e.icd_version
    UNION ALL SELECT 'PROC', subject_id, hadm_id, icd_code, e.icd_version, title
    FROM procedures_icd e JOIN code_lookup d ON kind = 'procedure' AND code = icd_code AND d.icd_version = e.icd_version
    UNION ALL SELECT 'LAB', subject_id, hadm_id, itemid::VARCHAR, NULL, title
    FROM labevents JOIN code_lookup USING (itemid) WHERE kind = 'item'"""

GENERIC_DRUG_NAMES = """
    SELECT subject_id, hadm_id, starttime, drug, ndc, title AS generic_name
    FROM prescriptions LEFT JOIN (
        FROM code_lookup WHERE kind = 'ndc_product' QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1
    ) ON code = regexp_extract(ndc, '^[^-]*(-[^-]*)?')"""

SEARCH_DISEASE_COHORT = """
    SELECT search, hadm_id, list(DISTINCT icd_code ORDER BY icd_code) AS codes FROM (
        SELECT 'I50' AS search, hadm_id, icd_code FROM diagnoses_icd WHERE starts_with(icd_code, 'I50')
        UNION ALL SELECT 'kidney', hadm_id, icd_code
        FROM diagnoses_icd e JOIN code_lookup d ON code = icd_code AND d.icd_version = e.icd_version
        WHERE kind = 'diagnosis' AND title ILIKE '%kidney%')
    GROUP BY search, hadm_id"""
