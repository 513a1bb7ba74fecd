"""A studio's business rules: its apps, vendors, promotions and model settings."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from importlib import resources
from pathlib import Path

PLATFORMS = ("iOS", "Android")
UNSPECIFIED = "Unspecified"


@dataclass(frozen=True)
class Promotion:
    """A sale during which purchases were logged at list price but earned only ``factor`` times that price."""

    first_day: date
    last_day: date
    factor: Decimal
    exempt_price: Decimal


@dataclass(frozen=True)
class PurchaseRule:
    """Rules for identifying an app's valid purchase events.

    ``transaction_attribute`` is specified without its platform prefix. A missing attribute fails
    ``must_be`` and passes the other two checks.
    """

    event_name: str
    price_attribute: str
    transaction_attribute: str | None = None
    must_be: Mapping[str, str] = field(default_factory=dict)
    must_be_if_set: Mapping[str, str] = field(default_factory=dict)
    must_not_be: Mapping[str, Sequence[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class App:
    """An app with its vendor identifiers, purchase rule and promotions."""

    name: str
    application_id: str
    bundles: Sequence[str]
    purchase: PurchaseRule
    promotions: Sequence[Promotion] = ()


@dataclass(frozen=True)
class AnalyticsConfig:
    """Settings for the in-app analytics vendor, which reports installs and purchases."""

    first_cohort: date
    house_channels: Sequence[str]
    price_fields: Sequence[str]


@dataclass(frozen=True)
class SocialConfig:
    """Settings for the social ad network, its affiliated channels and the studio's ad accounts."""

    network: str
    channels: Sequence[str]
    accounts: Sequence[str]


@dataclass(frozen=True)
class AggregatorConfig:
    """Settings for the spend aggregator. Networks that are loaded directly are ignored in its feed."""

    account_name: str
    ignored_networks: Sequence[str]


@dataclass(frozen=True)
class VideoConfig:
    """Settings for the rewarded-video vendor, a source of both ad revenue and paid installs."""

    network: str
    advertised_app: str
    app_names: Mapping[str, str]
    hand_kept_source: str


@dataclass(frozen=True)
class AttributionConfig:
    """Settings for the attribution vendor: tracked networks and the row limit per request."""

    networks: Sequence[str]
    slice_row_cap: int


@dataclass(frozen=True)
class ReportConfig:
    """The scope of the daily spend report."""

    first_day: date
    excluded_marketing_type: str


@dataclass(frozen=True)
class LtvConfig:
    """Settings for the lifetime-value projection. All ages are in days.

    Cohorts younger than ``mature_age`` are scaled by the benchmark curve, which pools the
    benchmark platform and countries. Older cohorts use their own logarithmic fit, whose squared
    residual at age k is weighted by (k + 1) ** ``weight_exponent``.
    """

    horizons: Sequence[int] = (1, 2, 3, 7, 14, 30, 45, 90, 180, 270)
    mature_age: int = 60
    weight_exponent: int = 100
    benchmark_platform: str = "iOS"
    benchmark_countries: Sequence[str] = ("us", "gb", "au", "jp")
    benchmark_youngest: int = 40
    benchmark_oldest: int = 100
    benchmark_length: int = 300

    def __post_init__(self) -> None:
        if (
            max(*self.horizons, self.mature_age, self.benchmark_oldest)
            >= self.benchmark_length
        ):
            raise ValueError(
                "benchmark_length must exceed every horizon and every age setting"
            )


@dataclass(frozen=True)
class Studio:
    """Top-level configuration holding all business rules that the jobs apply."""

    home_country: str
    developer_share: Decimal
    look_back_days: int
    apps: Sequence[App]
    analytics: AnalyticsConfig
    social: SocialConfig
    aggregator: AggregatorConfig
    video: VideoConfig
    attribution: AttributionConfig
    report: ReportConfig
    ltv: LtvConfig = LtvConfig()

    @classmethod
    def load(cls, path: str | Path | None = None) -> Studio:
        """Load a TOML config file, defaulting to the sample studio's. Unknown settings raise an error."""
        config_file = (
            Path(path) if path else resources.files(__package__) / "studio.toml"
        )
        settings = tomllib.loads(
            config_file.read_text(encoding="utf-8"), parse_float=Decimal
        )
        sections = {
            name: section_cls(**settings[name])
            for name, section_cls in _SECTION_CLASSES.items()
            if name in settings
        }
        return cls(
            **{
                **settings,
                **sections,
                "apps": [_parse_app_config(app) for app in settings["apps"]],
            }
        )

    @property
    def app_names(self) -> list[str]:
        return [app.name for app in self.apps]

    @property
    def app_by_bundle(self) -> dict[str, str]:
        return {bundle: app.name for app in self.apps for bundle in app.bundles}


_SECTION_CLASSES = {
    "analytics": AnalyticsConfig,
    "social": SocialConfig,
    "aggregator": AggregatorConfig,
    "video": VideoConfig,
    "attribution": AttributionConfig,
    "report": ReportConfig,
    "ltv": LtvConfig,
}


def _parse_app_config(settings: dict) -> App:
    purchase = PurchaseRule(**settings["purchase"])
    promotions = [
        Promotion(**promotion) for promotion in settings.get("promotions", ())
    ]
    return App(**{**settings, "purchase": purchase, "promotions": promotions})
