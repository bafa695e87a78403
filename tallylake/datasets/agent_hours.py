"""Agent hours dataset: metered usage and billable overage."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.datasets.spec import Dataset, dimension, measure, time_dimension
from tallylake.functions.labels import user_name
from tallylake.functions.times import event_time
from tallylake.functions.usage import INCLUDED, OVERAGE, hours_in
from tallylake.sources.lake import Lake


def agent_hours(metering_records: DataFrame) -> DataFrame:
    """Split each metering record into hours included in the subscription and billable overage."""
    return metering_records.withColumns(
        {
            "user_name": user_name(),
            "overage_hours": hours_in(OVERAGE),
            "included_hours": hours_in(INCLUDED),
            "event_time": event_time(),
        }
    )


AGENT_HOURS = Dataset(
    name="agent_hours",
    description="Metered agent hours, split into included hours and billable overage.",
    tables=("agent_hours_logs",),
    build=lambda lake, period: agent_hours(lake.table("agent_hours_logs", period)),
    # Column definitions, with display names and synonyms for dashboards and natural-language queries.
    fields=(
        dimension(
            "user_name", "User", "On whose behalf the agent worked.", "who, person"
        ),
        dimension(
            "subscription_type",
            "Subscription",
            "The edition that the user has.",
            "tier, plan",
        ),
        dimension(
            "reporting_service",
            "Surface",
            "Where it ran.",
            "feature, service, surface, capability",
        ),
        dimension(
            "usage_group",
            "Entitlement",
            "Included, or Extra if billed.",
            "billing, overage, included",
        ),
        measure(
            "usage_hours",
            "Agent Hours",
            "All metered hours, billed or not.",
            "hours, usage, consumption, agent time",
            type="double",
        ),
        measure(
            "overage_hours",
            "Billable Overage Hours",
            "The only hours that cost money.",
            "overage, extra hours, billed hours, cost",
            type="double",
        ),
        measure(
            "included_hours",
            "Included Hours",
            "Hours that the subscription has paid for.",
            "free hours, entitled hours",
            type="double",
        ),
        dimension("service_resource_arn", "Resource", "The ARN of what ran."),
        time_dimension("The time of metering.", "when, date"),
    ),
)


def agent_hours_dataset(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return metering records split into included and billable hours, and register the ``agent_hours`` view."""
    return AGENT_HOURS.publish(Lake(spark, lake_dir))
