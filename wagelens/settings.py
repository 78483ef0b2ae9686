"""User-configurable settings and their defaults. ``load_settings`` reads the same fields from a TOML file."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import get_origin


@dataclass(frozen=True)
class CleaningRules:
    """Wage cleaning rules.

    An amount above ``annual_threshold`` is treated as annual regardless of its unit; None disables this rule.
    ``caps`` overrides or extends the default maximum amount for each pay unit.
    """

    annual_threshold: float | None = 50_000.0
    caps: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class TitleRules:
    """Filter for target jobs: a full occupation name match, or a job title containing one of the keywords."""

    occupations: Sequence[str] = ("Data Scientists", "Business Intelligence Analysts")
    keywords: Sequence[str] = (
        "Data Analyst",
        "Data Scientist",
        "Data Science",
        "Business Analyst",
        "Data Analytics",
        "Advanced Analytics",
    )


@dataclass(frozen=True)
class Role:
    """A job role, matched by a job title substring or an occupation name prefix."""

    name: str
    title_contains: Sequence[str] = ()
    occupation_starts: Sequence[str] = ()

    @property
    def column(self) -> str:
        """The role name as a snake_case column name."""
        return "".join(char if char.isalnum() else "_" for char in self.name.lower())


# The analytics roles whose wages the report compares.
ANALYTICS_ROLES = (
    Role("Data Analyst", ("data analyst", "data analytics", "advanced analytics")),
    Role("Data Scientist", ("data science", "data scientist"), ("data scientist",)),
    Role("Business Analyst", ("business analyst",), ("business intelligence analyst",)),
)

# The columns of the outreach list, in export order.
CONTACT_COLUMNS = (
    "received_date",
    "job_title",
    "soc_title",
    "total_worker_positions",
    "wage_rate_of_pay_from",
    "wage_unit_of_pay",
    "employer_name",
    "employer_address1",
    "employer_poc_last_name",
    "employer_poc_first_name",
    "employer_poc_job_title",
    "employer_poc_email",
    "employer_poc_address1",
    "employer_poc_address2",
    "employer_poc_city",
    "employer_poc_state",
    "employer_poc_postal_code",
    "employer_state",
)


@dataclass(frozen=True)
class ContactRules:
    """Filters and output columns used to build the outreach list from the target jobs.

    ``worksite_states`` adds a column that lists all worksite states of the row's employer.
    ``xlsx`` also exports the list as XLSX workbooks.
    """

    states: Sequence[str] = ("NJ", "NY", "CT")
    transfers_only: bool = True
    columns: Sequence[str] = CONTACT_COLUMNS
    worksite_states: bool = False
    xlsx: bool = False


@dataclass(frozen=True)
class ReportRules:
    """Size limits for the report sections. A ``top_`` limit of 0 keeps every label."""

    top_occupations: Sequence[int] = (30, 40)
    top_employers: int = 40
    top_states: int = 40
    preview_size: int = 20
    quantile_step: float = 0.1
    occupation_min_counts: Sequence[int] = (50, 500)


@dataclass(frozen=True)
class Settings:
    """Top-level settings. With ``strict``, a non-integer count fails the job instead of being reported."""

    cleaning: CleaningRules = field(default_factory=CleaningRules)
    titles: TitleRules = TitleRules()
    roles: Sequence[Role] = ANALYTICS_ROLES
    contacts: ContactRules = ContactRules()
    report: ReportRules = ReportRules()
    strict: bool = False


DEFAULTS = Settings()

_SECTION_CLASSES = {
    "cleaning": CleaningRules,
    "titles": TitleRules,
    "contacts": ContactRules,
    "report": ReportRules,
}


def _parse_section[T](section_cls: type[T], values: Mapping[str, object]) -> T:
    """Build a settings dataclass from a TOML table. List fields reject strings, which would iterate by character."""
    for setting in fields(section_cls):
        if get_origin(setting.type) is Sequence and not isinstance(
            values.get(setting.name, []), (list, tuple)
        ):
            raise TypeError(f"{setting.name} must be a list")
        if setting.type is bool and not isinstance(
            values.get(setting.name, False), bool
        ):
            raise TypeError(f"{setting.name} must be true or false")
    return section_cls(**values)


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file. Omitted keys keep their defaults; unknown keys raise an error."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    try:
        parsed = {
            name: _parse_section(cls, config[name])
            for name, cls in _SECTION_CLASSES.items()
            if name in config
        }
        if "roles" in config:
            parsed["roles"] = tuple(
                _parse_section(Role, role) for role in config["roles"]
            )
        return _parse_section(Settings, config | parsed)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error
