"""Composable DataFrame transformations.

Each operator supports both visit grains (hospital admission and ICU stay) through these shared schemas:

visits
    ``visit_id, subject_id, hadm_id, start_ts, end_ts, los, age, gender, ethnicity, insurance``. A cohort adds
    ``label``; samples add the observation window, ``window_start`` and ``window_end``.
events
    ``visit_id, code, event_ts`` and, where applicable, ``stop_ts, value, unit, rate, order_id``.
series
    ``visit_id, modality, code, bucket, signal, value``: sparse long format, with one row per populated cell.
predictions
    ``label, prob, logit`` and any demographic columns.
"""
