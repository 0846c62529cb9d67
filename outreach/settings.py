"""Site, campaign and region configuration."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, fields, replace
from typing import Any, Literal

# Valid province codes.
PROVINCES = range(1, 13)


class SettingsError(ValueError):
    """A setting is missing, unknown or out of range."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _is_tuple_of(item_type: type, values: object) -> bool:
    return isinstance(values, tuple) and all(
        isinstance(value, item_type) for value in values
    )


@dataclass(frozen=True)
class Region:
    """A geographic area with its own send lists and eligibility rules.

    Attributes:
        name: Prefix for the region's file names. Also selects its rows from the target lists.
        provinces: Provinces whose members are invited.
        merge: Strategy for deduplicating a member's records. "collapse" takes the first non-null
            value of each column independently; "rank" keeps the entire top-ranked record.
        keep_missing_code: Whether a member without a coverage code can be invited.
        province_before_merge: Whether to filter records by province before merging. Otherwise
            all records are merged and the filter applies to the resulting province.
        any_target_list: Whether to take targets from every supplied list, regardless of region.
    """

    name: str
    provinces: tuple[int, ...]
    merge: Literal["collapse", "rank"]
    keep_missing_code: bool
    province_before_merge: bool
    any_target_list: bool = False

    def __post_init__(self) -> None:
        _require(
            re.fullmatch(r"[^\W_][\w -]*", self.name),
            f"region name {self.name!r} cannot start a file name",
        )
        _require(
            self.provinces and _is_tuple_of(int, self.provinces),
            f"the provinces of {self.name} must be a list of numbers",
        )
        _require(
            self.merge in ("collapse", "rank"), "merge must be 'collapse' or 'rank'"
        )
        for name in (field.name for field in fields(self) if field.type == "bool"):
            _require(
                isinstance(getattr(self, name), bool), f"{name} must be true or false"
            )


BRUSSELS = Region(
    name="Brussels",
    provinces=(10,),
    merge="collapse",
    keep_missing_code=True,
    province_before_merge=False,
)
WALLONIE = Region(
    name="Wallonie",
    provinces=(4, 5, 6, 7, 12),
    merge="rank",
    keep_missing_code=False,
    province_before_merge=True,
)


@dataclass(frozen=True)
class Settings:
    """Campaign configuration. The first four fields are site-specific codes with no default.

    Attributes:
        org: Sender used to filter documents in the delivery log.
        opt_out_signal: Signal code indicating that a member opted out of this campaign.
        digital_channel: Channel name of the digital mailbox in the delivery log.
        reminder_prefix: Name prefix of this campaign's documents.
        regions: Regions to produce send lists for.
        lookback_months: Number of months a member counts as a digital reader after a read.
        follow_up_scope: "all" sends a letter to everyone who left a reminder unread, from every
            region and even after an opt-out. "cohort" limits letters to the region's own cohort.
        notified_status: Status of a document whose recipient was notified.
        failed_status: Status of a document whose notification failed.
        member_class: Member class eligible for invitation.
        statuses_before: Statuses that qualify when dated before the first day of next month.
        statuses_through: Statuses that qualify when dated on or before that day.
        statuses_never: Valid statuses that never qualify.
        lowest_code: Minimum valid coverage code, compared lexicographically.
        barred_codes: Inclusive lexicographic range of codes that make a member ineligible.
    """

    org: str
    opt_out_signal: str
    digital_channel: str
    reminder_prefix: str
    regions: tuple[Region, ...] = (BRUSSELS, WALLONIE)
    lookback_months: int = 18
    follow_up_scope: Literal["all", "cohort"] = "all"
    notified_status: str = "DELIVERED"
    failed_status: str = "FAILED"
    member_class: str = "B"
    statuses_before: tuple[str, ...] = ("A", "B", "C", "L")
    statuses_through: tuple[str, ...] = ("T",)
    statuses_never: tuple[str, ...] = ("O",)
    lowest_code: str = "000"
    barred_codes: tuple[str, str] = ("750", "755")

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if field.type == "str":
                _require(
                    isinstance(value, str) and value,
                    f"{field.name} must be a non-empty text",
                )
            elif field.type.startswith("tuple[str"):
                _require(
                    _is_tuple_of(str, value), f"{field.name} must be a list of texts"
                )
        names = self.region_names
        _require(names, "at least one region is required")
        _require(
            len({name.lower() for name in names}) == len(names),
            "region names must differ",
        )
        _require(
            isinstance(self.lookback_months, int) and self.lookback_months > 0,
            "lookback_months must be a positive number",
        )
        _require(
            self.follow_up_scope in ("all", "cohort"),
            "follow_up_scope must be 'all' or 'cohort'",
        )
        _require(
            len(self.barred_codes) == 2, "barred_codes must be a first and a last code"
        )

    @property
    def region_names(self) -> list[str]:
        return [region.name for region in self.regions]

    @property
    def affiliated_statuses(self) -> list[str]:
        return [*self.statuses_before, *self.statuses_through]

    def require_regions(self, *names: str) -> None:
        """Raise SettingsError if any name is not a configured region."""
        unknown = sorted(set(names) - set(self.region_names))
        _require(not unknown, f"unknown regions: {', '.join(unknown)}")

    def only(self, *names: str) -> Settings:
        """Return a copy of these settings restricted to the named regions."""
        self.require_regions(*names)
        return replace(self, regions=tuple(r for r in self.regions if r.name in names))

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a mapping, with `regions` given as a list of mappings."""
        if "regions" in config:
            config = {
                **config,
                "regions": [_build_from_dict(Region, r) for r in config["regions"]],
            }
        return _build_from_dict(cls, config)

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file."""
        try:
            with open(path, "rb") as file:
                config = tomllib.load(file)
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error
        return cls.from_mapping(config)


def _build_from_dict(cls: type, config: Mapping[str, Any]) -> Any:
    missing = [
        f.name for f in fields(cls) if f.default is MISSING and f.name not in config
    ]
    _require(not missing, f"missing settings: {', '.join(missing)}")
    unknown = sorted(set(config) - {f.name for f in fields(cls)})
    _require(not unknown, f"unknown settings: {', '.join(unknown)}")
    return cls(**{k: tuple(v) if isinstance(v, list) else v for k, v in config.items()})
