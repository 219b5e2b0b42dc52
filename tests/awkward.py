"""Synthetic hospital records covering the edge cases that the table schemas allow.

Timestamps fall on, or one microsecond off, whole hours around a daylight saving time transition. Ids may be negative,
orphaned or inconsistent. Keys are skewed: one patient, one admission and one stay account for about a third of the rows.
"""

import math
import random
from datetime import datetime, timedelta

_BASE_TIME = datetime(2150, 3, 1)
_CODES = [
    "4280",
    "428",
    "428 ",
    "0389",
    "V10",
    "E11",
    "e11",
    "I509",
    "I25",
    "N183",
    "J44",
    "585",
    "SEP",
    "É1",
    "",
    "😀",
]
_RACES = [
    "WHITE",
    "White",
    "MÉTIS",
    'O\'BRIEN, "X"',
    "${env:HOME}",
    "a\\b",
    " ",
    "",
    None,
]
_NDCS = [
    "2751001",
    "00002751001",
    "12345067801",
    "0002-7510-01",
    "0002-7510",
    "0",
    "123456789012",
    "1\n",
    "",
    None,
]
_DOSES = [
    "5",
    " 5 ",
    ".5",
    "5.",
    "-1e2",
    "0",
    "1-2",
    "1,000",
    "5\n",
    "NaN",
    "1d",
    "",
    None,
]
_DRUGS = ["Insulin", " insulin\t", "A  B", "É b", "  ", "", None]
_LOGITS = [-800.0, -2.0, -0.0, 0.0, 0.5, 3.0, 800.0, math.inf, -math.inf, math.nan]
_WORDS = [
    *[
        "fever",
        "Fevers",
        "CAD/COPD",
        "chest\r\n pain",
        "heart failure",
        "Lasix",
        "cocaine",
        "éfever",
        "𝐀sob",
        "😀sob",
    ],
    *[
        "no",
        "NO",
        "not",
        "denies",
        "self-discontinuing",
        "family history of",
        "past",
        "runs in  the family",
        "ſob",
    ],
    *[
        "mild",
        "SEVERE",
        "Plan:",
        "a:b:c",
        ":",
        "2.5",
        "Dr.",
        "...",
        "?",
        ";",
        "\n",
        "\r",
        "\t",
        '"',
        "\\",
        "\xa0",
        ",",
    ],
]

_LOOKUP = [
    *(
        {"kind": "icd_map", "code": code, "icd10cm": target, "title": 'Some "Title"'}
        for code, target in [
            ("428", "I509"),
            ("428", "J440"),
            ("4280", "N18"),
            ("038", None),
            ("038", "A41"),
        ]
    ),
    {"kind": "icd_map", "code": "585", "icd10cm": "N189", "title": "\tÉ, tab "},
    {"kind": "icd_map"},
    {
        "kind": "ndc_product",
        "code": "0002-7510",
        "title": "Insulin",
        "pharm_classes": "A [CS], B [EPC], B [EPC]",
    },
    {
        "kind": "ndc_product",
        "code": "00002-7510",
        "title": "INSULIN",
        "pharm_classes": "C [EPC]",
    },
    {
        "kind": "ndc_product",
        "code": "0002-7510",
        "title": "Acétate 康😀",
        "pharm_classes": None,
    },
    {
        "kind": "ndc_product",
        "code": "12345-678",
        "title": None,
        "pharm_classes": " b [EPC],x`y.z [EPC]",
    },
    {
        "kind": "ndc_product",
        "code": "12345-0678",
        "title": "Other",
        "pharm_classes": "D [EPC]",
    },
    {"kind": "ndc_product", "code": "0000-000", "title": "Zero", "pharm_classes": ""},
    {"kind": "ndc_product", "code": "x-1", "title": "Broken"},
    *(
        {
            "kind": "diagnosis",
            "code": "585",
            "icd_version": 9,
            "title": "KIDNEY trouble",
        }
        for _ in range(2)
    ),
    {"kind": "diagnosis", "code": "N183", "icd_version": 10, "title": None},
    {"kind": "procedure", "code": "0389", "icd_version": 9, "title": "A procedure"},
    *(
        {"kind": kind, "itemid": item_id, "title": "Item"}
        for kind in ("item", "keep_item")
        for item_id in (9, 9, 10, None)
    ),
    *({"kind": "keep_diagnosis", "code": code} for code in ("I50", "I50", "e11", None)),
]


class _RecordGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, null_rate=0.08):
        return None if self.random.random() < null_rate else value

    def parent(self, parents):
        return parents[0] if self.random.random() < 0.33 else self.pick(parents)

    def later(self, timestamp, hour_offsets):
        jitter = timedelta(microseconds=self.pick([0, 0, 0, 1, -1, 1_800_000_000]))
        return (
            (timestamp or _BASE_TIME)
            + timedelta(hours=self.pick(hour_offsets))
            + jitter
        )

    def number(self):
        typical_values = [self.random.randrange(400) / 8 for _ in range(14)]
        return self.pick([0.0, -0.0, -3.5, 999999.0, math.nan, None, *typical_values])

    def measurement(self):
        item_id = self.pick([9, 9, 9, 10, 100, 101, -5])
        unit = self.pick(
            {
                9: ["bpm"] * 60 + ["BPM"],
                10: ["kg", "kg ", None],
                100: [None] * 60 + ["g"],
            }.get(item_id, [""])
        )
        return {
            "itemid": item_id,
            "valuenum": 7.0 if item_id == 101 else self.number(),
            "valueuom": unit,
        }

    def keys(self, row, *key_columns):
        return {
            column: self.pick([row[column]] * 24 + [row[column] + 1, 10**12])
            for column in key_columns
        }

    def repeated(self, rows):
        return rows + self.random.sample(rows, len(rows) // 8)

    def patient(self, subject_id):
        first_year = self.pick([2008, 2011, 2014, 2017, 2020])
        return {
            "subject_id": subject_id,
            "gender": self.pick("MF"),
            "anchor_age": 50 if subject_id == -3 else self.pick([17, 18, 40, 70, 91]),
            "anchor_year": self.pick([2149, 2150, 2150, 2151, 2300]),
            "anchor_year_group": f"{first_year} - {first_year + 2}",
            "dod": self.maybe(self.later(_BASE_TIME, range(120, 360, 24)).date(), 0.5),
        }

    def admission(self, hadm_id, patient):
        start = self.later(
            _BASE_TIME, [*range(0, 240, 12), 720, 792, 864, 1440, 7300, 9000]
        )
        end = self.later(start, [-48, -1, 0, 48, 50, 72, 72, 120, 191, 192])
        null_rate = 0.06 if hadm_id else 0
        return {
            "hadm_id": hadm_id,
            **self.keys(patient, "subject_id"),
            "admittime": self.maybe(start, null_rate),
            "dischtime": self.maybe(
                end if hadm_id else start + timedelta(hours=100), null_rate
            ),
            "deathtime": self.maybe(self.later(end, [0, 1]), 0.8),
            "insurance": self.pick(["Private", "Other", None]),
            "race": self.pick(_RACES),
            "hospital_expire_flag": self.pick([0, 0, 0, 0, 0, 1, None]),
        }

    def stay(self, stay_id, admission):
        start = self.later(admission["admittime"], range(-2, 100))
        return {
            "stay_id": stay_id,
            **self.keys(admission, "subject_id", "hadm_id"),
            "first_careunit": self.maybe(" Trauma, burns "),
            "intime": self.maybe(start, 0.05 if stay_id else 0),
            "outtime": self.maybe(
                self.later(
                    start, [-5, 0, 24, 26, 50, 72, 74, 74, 99, 99] if stay_id else [99]
                ),
                0.05,
            ),
            "los": self.pick([0.5, 3.0, 3.0, 3.5, 3.5, 9.0, math.nan, None]),
        }

    def chart(self, stay):
        chart_time = self.later(stay["intime"], range(-2, 102))
        return {
            **self.keys(stay, "stay_id"),
            "charttime": chart_time,
            "storetime": self.maybe(chart_time),
            **self.measurement(),
        }

    def bedside_event(self, stay):
        start = self.later(stay["intime"], range(-4, 100, 2))
        return {
            **self.keys(stay, "stay_id", "subject_id", "hadm_id"),
            "kind": self.pick(["input", "input", "output", "procedure"]),
            "itemid": self.pick([9, 10, 200]),
            "starttime": start,
            "endtime": self.maybe(self.later(start, [-1, 0, 1, 2, 5, 27, 80])),
            "rate": self.number(),
            "amount": self.number(),
            "orderid": self.maybe(self.pick([1, 2, 3])),
        }

    def lab(self, labevent_id, admission):
        foreign_keys = self.keys(admission, "subject_id", "hadm_id")
        chart_time = self.later(admission["admittime"], range(-30, 130))
        foreign_keys["hadm_id"] = self.maybe(foreign_keys["hadm_id"], 0.4)
        return {
            "labevent_id": labevent_id,
            **foreign_keys,
            "charttime": chart_time,
            **self.measurement(),
        }

    def prescription(self, admission):
        start = self.later(admission["admittime"], range(-8, 120, 4))
        return {
            **self.keys(admission, "subject_id", "hadm_id"),
            "starttime": self.maybe(start),
            "stoptime": self.maybe(self.later(start, [-1, 0, 1, 4, 24, 48, 200])),
            "drug_type": "MAIN",
            "drug": self.pick(_DRUGS),
            "ndc": self.pick(_NDCS),
            "dose_val_rx": self.pick(_DOSES),
        }

    def billed(self, admission):
        return {
            **self.keys(admission, "subject_id", "hadm_id"),
            "seq_num": self.pick([1, 2]),
            "chartdate": self.later(admission["admittime"], range(-24, 120, 24)).date(),
            "icd_code": self.pick(_CODES),
            "icd_version": self.pick([9, 10]),
        }

    def note(self, index):
        words = self.random.choices(_WORDS, k=self.pick([0, 1, 5, 40, 40, 400]))
        return {
            "note_id": f"note-{index}",
            "subject_id": index,
            "hadm_id": self.maybe(index),
            "note_type": self.pick(["discharge", "radiology"]),
            "charttime": _BASE_TIME,
            "text": "".join(word + self.pick([" ", " ", " ", ""]) for word in words),
        }

    def prediction(self, sample_id):
        fold = self.pick([0, 1, 7, 8])
        return {
            "sample_id": sample_id,
            "fold": fold,
            "label": {7: 0, 8: 1}.get(fold, self.pick([0, 1])),
            "prob": self.pick(
                [0.0, 0.3, 0.5, 0.5, 0.7, 1.0, 1e-60, self.random.random() / 5]
            ),
            "logit": self.pick(_LOGITS),
            "ethnicity": self.pick(_RACES),
            "gender": self.pick(["M", "F", None]),
            "age": self.pick([-3, 0, 69, 70, None]),
        }


def generate_edge_case_records(seed=1):
    """Return a mapping from each source table name to a list of row dictionaries."""
    generator = _RecordGenerator(seed)
    patients = [generator.patient(subject_id) for subject_id in range(-3, 27)]
    admissions = [
        generator.admission(hadm_id, generator.parent(patients))
        for hadm_id in range(120)
    ]
    stays = [
        generator.stay(stay_id, generator.parent(admissions)) for stay_id in range(80)
    ]
    return {
        "patients": patients,
        "admissions": admissions,
        "icustays": stays,
        "chartevents": generator.repeated(
            [generator.chart(generator.parent(stays[:70])) for _ in range(4000)]
        ),
        "icu_events": generator.repeated(
            [generator.bedside_event(generator.parent(stays[:70])) for _ in range(2500)]
        ),
        "labevents": [
            generator.lab(labevent_id, generator.parent(admissions))
            for labevent_id in range(2500)
        ],
        "prescriptions": generator.repeated(
            [generator.prescription(generator.parent(admissions)) for _ in range(2000)]
        ),
        "diagnoses_icd": generator.repeated(
            [generator.billed(generator.parent(admissions)) for _ in range(400)]
        ),
        "procedures_icd": generator.repeated(
            [generator.billed(generator.parent(admissions)) for _ in range(300)]
        ),
        "clinical_notes": [generator.note(index) for index in range(120)],
        "predictions": generator.repeated(
            [generator.prediction(sample_id) for sample_id in range(400)]
        ),
        "code_lookup": [
            {"line_no": 5 * index, **entry} for index, entry in enumerate(_LOOKUP)
        ][::-1],
    }
