"""Study-specific configuration: centres, organs, forms and visit schedule."""

from dataclasses import dataclass
from datetime import date

Rules = tuple[tuple[str, str], ...]
"""Ordered (substring, label) pairs. The first match takes precedence."""


@dataclass(frozen=True)
class Schedule:
    """Follow-up visits are due ``months`` after the transplant, plus or minus ``tolerance_days``."""

    months: tuple[int, ...] = (3, 6, 9, 12)
    tolerance_days: int = 28

    def __post_init__(self) -> None:
        if not self.months or list(self.months) != sorted(set(self.months)):
            raise ValueError(
                f"Milestones must be distinct and in rising order, got {self.months}"
            )
        if self.tolerance_days < 0:
            raise ValueError(
                f"The tolerance cannot be negative, got {self.tolerance_days}"
            )


@dataclass(frozen=True)
class Study:
    """Configuration for one cohort. Use ``dataclasses.replace`` to derive a variant.

    Attributes:
        center_rules: Rules that map an export directory name to a centre.
        organ_rules: Rules that map a file path, relative to its export, to an organ.
        clinical_forms: The forms whose fields are imported as facts.
        form_spellings: File name aliases for the clinical forms.
        schedule: The follow-up visit schedule.
    """

    center_rules: Rules
    organ_rules: Rules
    clinical_forms: tuple[str, ...]
    form_spellings: Rules = ()
    schedule: Schedule = Schedule()

    @property
    def centers(self) -> list[str]:
        return sorted({label for _, label in self.center_rules})

    @property
    def organs(self) -> list[str]:
        return sorted({label for _, label in self.organ_rules})


# The centre codes, organ names and form names used in the cohort's export paths.
TRANSPLANT_COHORT = Study(
    center_rules=(
        ("HD", "HD"),
        ("KUM", "KUM"),
        ("MRI", "MRI"),
        ("TUE", "TUE"),
        ("MHH", "MHH"),
    ),
    organ_rules=(
        ("Niere", "Niere"),
        ("Herz", "Herz"),
        ("Stamm", "Stammzellen"),
        ("Pankreas", "Pankreas"),
        ("Lunge", "Lunge"),
        ("Leber", "Leber"),
    ),
    clinical_forms=(
        "General_information",
        "Recipient_Information",
        "Post-operative_course",
        "BImmunosuppressive_Drugs",
        "FImmunosuppressive_Drugs",
        "Conditioning_Regimen",
        "Vir_Viral_complications",
        "Myc_Fungal_complications",
        "Transplant_proceedings_overview",
        "Anti_infective_prophylaxis",
        "Bac_Bacterial_complications",
        "Par_Parasite_complications",
    ),
    form_spellings=(
        ("TransplantProcOver", "Transplant_proceedings_overview"),
        ("AntiInfProphy", "Anti_infective_prophylaxis"),
        ("BacterialComp", "Bac_Bacterial_complications"),
        ("ParasiteComp", "Par_Parasite_complications"),
    ),
)

STANDARD_SCHEDULE = TRANSPLANT_COHORT.schedule

DATA_LOCK_DATE = date(2024, 6, 30)
"""The last date covered by the archived fact table, used as the cut-off for reports on the archive."""
