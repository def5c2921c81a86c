"""Cohort table schemas, keys, and the codes used by the data capture system."""

ENROLMENT_KEY = ("patient_id", "center", "organ")
"""Identifies a patient at one centre for one organ. This key and ``DOCUMENT_KEY`` use null-safe equality."""

DOCUMENT_KEY = (*ENROLMENT_KEY, "document_id")
"""Identifies one filled-in form within an enrolment."""

BY_DOCUMENT = ("document_id", *ENROLMENT_KEY)
"""``DOCUMENT_KEY`` for grouping. Spark sorts on a prefix of the first column, so the most selective comes first."""

BY_CENTER = ("center",)
"""Leading partition column for document and enrolment tables, since each delivery comes from one centre."""

# Document status. A negative status means that the centre has discarded the document.
STATUS_CREATED = 0
STATUS_FINAL = 2

# Flag value for a mandatory field, and entry code for an empty field.
MANDATORY = "Ja"
ENTRY_CODE_EMPTY = "3"

# Type name for numeric fields in the field metadata.
NUMBER_TYPE = "Zahl"

# Column headers common to all forms. The patient column is matched by prefix.
PATIENT_PREFIX = "patient"
DOCUMENT_HEADER = "Dokument"
CONTAINER_HEADER = "Container"
RECORDED_HEADER = "Erfassungsdatum"
STATUS_HEADER = "Status"

# File path substrings that identify the enrolment form and the follow-up visit form.
ENROLMENT_FORM_MARK = "General"
VISIT_FORM_MARK = "Recipient"

# Field name substrings that identify transplant and visit dates; also used as the event names.
TRANSPLANT_DATE_FIELD = "TxDate"
VISIT_DATE_FIELD = "DateFU"

# The two sample categories and their source forms.
BLOOD_SAMPLE = "Blut"
OTHER_SAMPLE = "Bio"
SAMPLE_FORMS = {BLOOD_SAMPLE: "BloodSample", OTHER_SAMPLE: "OtherSample"}

FACT_TYPES = {
    "patient_id": "string",
    "document_id": "string",
    "container_id": "string",
    "recorded_on": "string",
    "status": "int",
    "file_path": "string",
    "center": "string",
    "organ": "string",
    "field_name": "string",
    "field_value": "string",
    "mandatory": "string",
    "entry_code": "string",
    "export_date": "date",
    "entry_label": "string",
}
FACT_COLUMNS = tuple(FACT_TYPES)

_SAMPLE_COLUMNS = (
    "file_id bigint, patient_id string, document_id string, container_id string, recorded_on string, "
    "status string, id_sample string"
)

SCHEMAS = {
    "form_facts": ", ".join(
        f"{name} {data_type}" for name, data_type in FACT_TYPES.items()
    ),
    "export_files": (
        "file_id bigint, export_dir string, file_path string, header_text string, arrived_at timestamp_ntz"
    ),
    "export_records": "record_id bigint, file_id bigint, record_text string",
    "field_metadata": "file_id bigint, field_name string, mandatory string, field_type string",
    "code_lists": "file_id bigint, field_name string, code string, meaning string",
    "entry_states": "file_id bigint, nr string, description string, code string, meaning string",
    "blood_samples": f"{_SAMPLE_COLUMNS}, id_parent string, type_code string, taken_on string, volume_ml string",
    "other_samples": f"{_SAMPLE_COLUMNS}, type_code string, taken_on string, storage_code string, remark string",
}
