"""Rules for identifying title analysts and assigning them to teams."""

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class TeamRule:
    """A rule that assigns the listed ``people`` and the direct reports of ``managers`` to ``team``."""

    team: str
    people: tuple[str, ...] = ()
    managers: tuple[str, ...] = ()


# The first matching rule wins. All names in this module are fictional; supply your own roster.
TEAM_RULES = (
    TeamRule("Title Team Leaders", managers=("Orla Venmarrow", "Dask Hollerin")),
    TeamRule("WBCO Taskforce", people=("Ysen Brannowick",)),
    TeamRule("Bullpen Taskforce", people=("Tavi Quillondar",)),
    TeamRule("TIL Taskforce", people=("Merrin Oskavel", "Nessa Vorlindt")),
    TeamRule("Payments Taskforce", people=("Pell Drustane",)),
    TeamRule(
        "Requests Taskforce",
        people=("Ilvy Carrowmere", "Corvin Ashgrell", "Ebba Thrennick"),
    ),
    TeamRule("WBCO Taskforce", managers=("Ysen Brannowick",)),
    TeamRule("Bullpen Taskforce", managers=("Tavi Quillondar",)),
    TeamRule("TIL Taskforce", managers=("Merrin Oskavel",)),
    TeamRule("Payments Taskforce", managers=("Pell Drustane",)),
    TeamRule("Requests Taskforce", managers=("Ilvy Carrowmere",)),
    TeamRule("Title Admin Taskforce", managers=("Zev Tolmarrin",)),
)


@dataclass(frozen=True)
class StaffRules:
    """Team assignment rules, and the staff and date filters for productivity metrics."""

    team_rules: tuple[TeamRule, ...] = TEAM_RULES
    # An analyst is anyone whose job title contains this word.
    analyst_title_word: str = "Title"
    # Only rights created strictly after this timestamp are counted.
    counted_after: datetime = datetime(2021, 1, 1)
    # Staff excluded from the productivity report, matched by name suffix.
    productivity_excluded_suffixes: tuple[str, ...] = ("Skellovar",)
    # Staff excluded from the average throughput, matched by full name.
    throughput_excluded_names: tuple[str, ...] = (
        "Wynna Skellovar",
        "Odo Frennimark (Inactive)",
        "Liss Harrowmeld (Inactive)",
        "Corvin Ashgrell",
    )
