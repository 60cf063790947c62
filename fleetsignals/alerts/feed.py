"""Alert parsing and display formatting. Parsing is lenient because model output may not match the expected schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.signals import CRASH, ENGINE, union_kinds
from fleetsignals.functions import strict_json
from fleetsignals.functions.evaluation import with_computed
from fleetsignals.schemas import (
    BINARY,
    BOOLEAN,
    CRASH_ALERTS,
    LOG_POSITION,
    STRING,
    TIMESTAMP,
    struct,
)

# Display icon for each severity, ordered from least to most urgent.
SEVERITY_ICONS = {"LOW": "🟢", "MEDIUM": "🟡", "HIGH": "🟠", "CRITICAL": "🔴"}
OTHER_ICON = "⚪"
SEVERITIES = tuple(SEVERITY_ICONS)
UNKNOWN = "?"

VERDICT = struct(severity=STRING, explanation=STRING, recommended_action=STRING)
FEED = struct(
    struct(kind=STRING, vehicle_id=STRING, alert_time=TIMESTAMP),
    VERDICT,
    message=STRING,
)
RECORD_FEED = struct(LOG_POSITION, FEED, unparseable=BOOLEAN, record_value=BINARY)

_ALERT_FIELDS = strict_json.to_variant_schema(
    struct(CRASH_ALERTS, window_end=TIMESTAMP)
)


def kind_from_topic() -> Column:
    """Return ``CRASH`` for the crash alert topic and ``ENGINE`` for any other topic."""
    return F.when(F.col("topic") == CRASH.alert_table, CRASH.name).otherwise(
        ENGINE.name
    )


def parse_alerts(records: DataFrame) -> DataFrame:
    """Parse alert topic records without applying defaults.

    ``vehicle_id`` and ``alert_time`` are null if missing or invalid. ``answer`` is the JSON value of ``alert_json``,
    and ``verdict`` is the same value, parsed again if it is a string. A record that is not a single JSON object is
    flagged as ``unparseable`` and retains its raw bytes.
    """
    alert = F.col("alert")
    is_crash = kind_from_topic() == CRASH.name
    alert_time = F.when(is_crash, alert[CRASH.time]).otherwise(alert[ENGINE.time])
    fields = strict_json.parse(
        strict_json.decode_utf8(F.col("record_value")), _ALERT_FIELDS
    )
    parsed = with_computed(records, "alert", fields).select(
        *LOG_POSITION.names,
        kind_from_topic().alias("kind"),
        strict_json.as_string(alert["vehicle_id"]).alias("vehicle_id"),
        strict_json.as_type(alert_time, TIMESTAMP).alias("alert_time"),
        alert["alert_json"].alias("answer"),
        alert.isNull().alias("unparseable"),
        F.when(alert.isNull(), F.col("record_value")).alias("record_value"),
    )
    return _with_verdict(parsed)


def parse_answers(alerts: DataFrame) -> DataFrame:
    """Add ``answer`` and ``verdict``, as in ``parse_alerts``, to typed alerts."""
    return _with_verdict(
        alerts.withColumn("answer", F.col("alert_json").cast(strict_json.ANY_VALUE))
    )


def verdict_text(field: str) -> Column:
    """Extract a field from ``verdict``. Returns null unless the verdict is an object and the field is a string."""
    return strict_json.as_string(F.try_variant_get("verdict", f"$.{field}", "variant"))


def verdict_columns() -> dict[str, Column]:
    """Return non-null expressions for the ``VERDICT`` columns. A non-JSON answer is used as the explanation."""
    severity = verdict_text("severity")
    plain_text_answer = F.when(
        F.isnull("verdict"), strict_json.as_string(F.col("answer"))
    )
    return {
        "severity": F.when(severity != "", F.upper(severity)).otherwise(UNKNOWN),
        "explanation": F.coalesce(
            verdict_text("explanation"), plain_text_answer, F.lit("")
        ),
        "recommended_action": F.coalesce(verdict_text("recommended_action"), F.lit("")),
    }


def normalize_severity(severity: Column) -> Column:
    """Map any severity that is not in ``SEVERITIES`` to OTHER."""
    return F.when(severity.isin(*SEVERITIES), severity).otherwise("OTHER")


def build_feed_from_records(records: DataFrame) -> DataFrame:
    """Build one ``RECORD_FEED`` row per alert topic record."""
    is_parseable = ~F.col("unparseable")
    display_cols = {
        name: F.when(is_parseable, value) for name, value in _display_columns().items()
    }
    message = F.when(is_parseable, _format_message()).otherwise(
        F.format_string("[%s] (unparseable)", "kind")
    )
    return (
        parse_alerts(records)
        .withColumns(display_cols)
        .withColumn("message", message)
        .select(*RECORD_FEED.names)
    )


def build_feed_from_alerts(
    crash_alerts: DataFrame, engine_alerts: DataFrame
) -> DataFrame:
    """Build one ``FEED`` row per row of the typed crash and engine alert tables."""
    alerts = parse_answers(union_kinds(crash_alerts, engine_alerts, "alert_time"))
    return (
        alerts.withColumns(_display_columns())
        .withColumn("message", _format_message())
        .select(*FEED.names)
    )


def _with_verdict(alerts: DataFrame) -> DataFrame:
    answer = F.col("answer")
    verdict = F.when(
        strict_json.is_string(answer), strict_json.parse(answer.try_cast("string"))
    ).otherwise(answer)
    return with_computed(alerts, "verdict", verdict)


def _display_columns() -> dict[str, Column]:
    return {"vehicle_id": F.coalesce("vehicle_id", F.lit(UNKNOWN)), **verdict_columns()}


def _format_message() -> Column:
    icons = F.map_from_arrays(
        F.lit(list(SEVERITY_ICONS)), F.lit(list(SEVERITY_ICONS.values()))
    )
    icon = F.coalesce(F.try_element_at(icons, F.col("severity")), F.lit(OTHER_ICON))

    def format_detail(label: str, column: str) -> Column:
        return F.when(F.col(column) != "", F.concat(F.lit(label), column))

    # Message layout: a header line, then one line per non-empty detail.
    return F.concat_ws(
        "\n",
        F.format_string(
            "%s [%s] %s  severity=%s", icon, "kind", "vehicle_id", "severity"
        ),
        format_detail("    why:    ", "explanation"),
        format_detail("    action: ", "recommended_action"),
    )
