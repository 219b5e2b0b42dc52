"""DuckDB reference queries for the cohort jobs, plus the visit subqueries shared by the other reference queries."""

_DIED_EXPR = "coalesce(dod::TIMESTAMP BETWEEN start_ts AND end_ts, false)::INT AS died"
_HOURS_EXPR = "floor((epoch_us(end_ts) - epoch_us(start_ts)) / 3600e6)::BIGINT AS hours"

ICU_VISITS = f"""(
    SELECT *, {_DIED_EXPR}, {_HOURS_EXPR} FROM (
        SELECT stay_id AS visit_id, stay_id, s.subject_id, hadm_id, intime, outtime, intime AS start_ts,
               outtime AS end_ts, if(isnan(los), NULL, los) AS los, anchor_age AS age, gender, race AS ethnicity,
               insurance, dod
        FROM icustays s JOIN admissions USING (hadm_id) JOIN patients p ON p.subject_id = s.subject_id
        WHERE anchor_age >= 18))"""

HOSPITAL_VISITS = f"""(
    SELECT *, {_DIED_EXPR}, {_HOURS_EXPR} FROM (
        SELECT hadm_id AS visit_id, hadm_id, subject_id, admittime, dischtime, admittime AS start_ts,
               dischtime AS end_ts, anchor_age AS age, gender, race AS ethnicity, insurance, dod, hospital_expire_flag
        FROM admissions JOIN patients USING (subject_id)
        WHERE anchor_age >= 18))"""

CONVERTED_DIAGNOSES = """(
    SELECT *, left(icd10_code, 3) AS root FROM (
        SELECT d.*, CASE WHEN d.icd_version = 9 THEN m.icd10cm ELSE d.icd_code END AS icd10_code
        FROM diagnoses_icd d LEFT JOIN (
            SELECT code, icd10cm FROM code_lookup WHERE kind = 'icd_map'
            QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1) m ON m.code = left(d.icd_code, 3)))"""

_SURVIVED_STAYS = f"(FROM {ICU_VISITS} WHERE dod IS NULL OR dod::TIMESTAMP >= end_ts)"
_SURVIVED_ADMISSIONS = f"(FROM {HOSPITAL_VISITS} WHERE hospital_expire_flag = 0)"
_DISEASES = ("I50", "I25", "N18", "J44")
_STAY_COLUMNS = (
    "stay_id, subject_id, hadm_id, intime, outtime, age, gender, ethnicity, insurance"
)
_ADMISSION_COLUMNS = (
    "hadm_id, subject_id, admittime, dischtime, age, gender, ethnicity, insurance"
)


def _readmission_sql(visits: str, days: int = 30) -> str:
    return f"""(
        WITH kept AS {visits}
        SELECT v.*, EXISTS (
            FROM kept o WHERE o.subject_id = v.subject_id AND o.visit_id <> v.visit_id
                AND o.start_ts > v.end_ts AND o.start_ts <= v.end_ts + INTERVAL {days} DAY)::INT AS label
        FROM kept v)"""


def _disease_filter_sql(visits: str, root: str) -> str:
    return f"(FROM {visits} WHERE hadm_id IN (SELECT hadm_id FROM {CONVERTED_DIAGNOSES} WHERE root = '{root}'))"


def recurrence_sql(root: str) -> str:
    return _readmission_sql(_disease_filter_sql(_SURVIVED_ADMISSIONS, root))


def union_all(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


ICU_MORTALITY_LABELS = (
    f"(SELECT *, died AS label FROM {ICU_VISITS} WHERE hours IS NOT NULL)"
)
HOSPITAL_MORTALITY_LABELS = (
    f"(SELECT *, died AS label FROM {HOSPITAL_VISITS} WHERE hours IS NOT NULL)"
)
ICU_LONG_STAY_LABELS = f"(SELECT *, (los > 3)::INT AS label FROM {ICU_VISITS} WHERE hours IS NOT NULL AND los IS NOT NULL)"
ICU_READMISSION_LABELS = _readmission_sql(_SURVIVED_STAYS)
HOSPITAL_READMISSION_LABELS = _readmission_sql(_SURVIVED_ADMISSIONS)

ICU_MORTALITY_COHORT = f"SELECT {_STAY_COLUMNS}, dod, label FROM {ICU_MORTALITY_LABELS}"
HOSPITAL_MORTALITY_COHORT = (
    f"SELECT {_ADMISSION_COLUMNS}, dod, label FROM {HOSPITAL_MORTALITY_LABELS}"
)
ICU_READMISSION_COHORT = f"SELECT {_STAY_COLUMNS}, label FROM {ICU_READMISSION_LABELS}"
HOSPITAL_READMISSION_COHORT = (
    f"SELECT {_ADMISSION_COLUMNS}, label FROM {HOSPITAL_READMISSION_LABELS}"
)
ICU_LONG_STAY_COHORT = f"SELECT {_STAY_COLUMNS}, label FROM {ICU_LONG_STAY_LABELS}"
HOSPITAL_LONG_STAY_COHORT = f"""
    SELECT {_ADMISSION_COLUMNS}, floor(hours / 24)::INT AS los_days, (los_days > 7)::INT AS label FROM {HOSPITAL_MORTALITY_LABELS}"""

DISEASE_RECURRENCE_COHORTS = union_all(
    f"SELECT '{root}' AS disease, {_ADMISSION_COLUMNS}, label FROM {recurrence_sql(root)}"
    for root in _DISEASES
)
DISEASE_FILTERED_COHORTS = union_all(
    f"SELECT '{root}' AS disease, {_STAY_COLUMNS}, label FROM {_disease_filter_sql(ICU_READMISSION_LABELS, root)}"
    for root in _DISEASES
)

ALL_STANDARD_COHORTS = union_all(
    f"""SELECT '{grain}' AS grain, '{"readmission" if days else "mortality"}' AS task, {days} AS gap_days,
               count(*) AS n_visits, count(DISTINCT subject_id) AS n_patients,
               count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
        FROM {_readmission_sql(eligible_visits, days) if days else mortality_labels}"""
    for grain, mortality_labels, eligible_visits in (
        ("icu", ICU_MORTALITY_LABELS, _SURVIVED_STAYS),
        ("hospital", HOSPITAL_MORTALITY_LABELS, _SURVIVED_ADMISSIONS),
    )
    for days in (0, 30, 60, 120)
)

INVALID_VISITS = union_all(
    f"""SELECT '{grain}' AS grain, '{task}' AS task, visit_id, subject_id,
               CASE WHEN start_ts IS NULL THEN 'missing_start' WHEN end_ts IS NULL THEN 'missing_end'
                    WHEN {"los IS NULL" if (grain, task) == ("icu", "length_of_stay") else "false"} THEN 'missing_los'
               END AS reason
        FROM {visits} WHERE reason IS NOT NULL"""
    for grain, visits in (("icu", ICU_VISITS), ("hospital", HOSPITAL_VISITS))
    for task in ("mortality", "length_of_stay")
)

CENSORED_ADMISSIONS = f"""
    SELECT hadm_id, subject_id, anchor_year - anchor_age AS birth_year,
           anchor_year + 2019 - right(anchor_year_group, 4)::INT AS min_valid_year, label,
           coalesce(label = 0 AND year(dischtime + INTERVAL 30 DAY) > min_valid_year
                    AND year(dischtime + INTERVAL 30 DAY) > max(year(dischtime)) OVER (PARTITION BY subject_id),
                    false) AS censored
    FROM {HOSPITAL_READMISSION_LABELS} JOIN patients USING (subject_id)"""

STAY_DEATH_SCOPES = """
    SELECT stay_id, subject_id, hadm_id, first_careunit, last_careunit, gender, race AS ethnicity,
           (CASE WHEN year(intime) < anchor_year - anchor_age THEN 90
                 ELSE year(intime) - (anchor_year - anchor_age) END)::INT AS age,
           coalesce(dod::TIMESTAMP BETWEEN admittime AND dischtime OR deathtime BETWEEN admittime AND dischtime,
                    false)::INT AS mortality_inhospital,
           coalesce(dod::TIMESTAMP BETWEEN intime AND outtime OR deathtime BETWEEN intime AND outtime,
                    false)::INT AS mortality_inunit
    FROM icustays JOIN admissions USING (subject_id, hadm_id) JOIN patients USING (subject_id)"""
