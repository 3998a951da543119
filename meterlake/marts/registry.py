"""Registry of marts that a configuration can reference by name."""

from meterlake.marts import bases, passengers, revenue, waits, zones
from meterlake.marts.mart import Mart
from meterlake.models import demand, fares, network, rhythms
from meterlake.profiling import drift, sketches
from meterlake.quality import deliveries
from meterlake.registry import Registry
from meterlake.sources.feeds import ZONES_TABLE

MARTS: Registry[Mart] = Registry(
    "mart",
    {
        "monthly_revenue": Mart(revenue.monthly_revenue),
        "hourly_passengers": Mart(passengers.hourly_passengers),
        "weekday_hour_passengers": Mart(passengers.weekday_hour_passengers),
        "amount_percentiles": Mart(sketches.amount_percentiles),
        "lateness": Mart(deliveries.lateness),
        "revenue_rollup": Mart.across_months(
            revenue.revenue_rollup, summarize=revenue.vendor_totals
        ),
        "daily_revenue_trend": Mart.across_months(
            revenue.daily_revenue_trend, summarize=revenue.day_totals, takes_period=True
        ),
        "peak_trips_in_progress": Mart.of_days(passengers.peak_trips_in_progress),
        # These marts require the columns retained by the yellow_taxi_detailed rule.
        "payment_tips": Mart(revenue.payment_tips),
        "zone_revenue": Mart(zones.zone_revenue, lookups=(ZONES_TABLE,)),
        "borough_flows": Mart(zones.borough_flows, lookups=(ZONES_TABLE,)),
        "top_routes": Mart(zones.top_routes),
        "route_sketches": Mart(sketches.monthly_sketches),
        "tariffs": Mart(fares.tariffs),
        "amount_bridge": Mart.across_months(
            revenue.amount_bridge, summarize=revenue.rate_totals
        ),
        "amount_drift": Mart.across_months(
            drift.month_on_month_distance, summarize=drift.distributions
        ),
        "route_travel_times": Mart.across_months(
            zones.route_travel_times, summarize=zones.route_durations
        ),
        "next_pickup_wait": Mart.of_days(
            waits.waits_within_hours, waits.next_pickup_wait
        ),
        "flow_rank": Mart.across_months(
            network.flow_rank, summarize=network.route_counts
        ),
        "zone_clusters": Mart.across_months(
            rhythms.cluster_zones, summarize=rhythms.hour_counts
        ),
        "forecast": Mart.across_months(
            demand.forecast_last_week,
            summarize=demand.zone_hours,
            lookups=(ZONES_TABLE,),
            takes_period=True,
        ),
        # This mart requires the columns retained by the for_hire rule.
        "base_activity": Mart(bases.base_activity),
    },
)
