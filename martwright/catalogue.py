"""Registry of the jobs exposed by the CLI."""

from martwright.models import (
    anomalies,
    categories,
    clusters,
    customer_value,
    forecast,
    recommendations,
    returns,
    transit,
)
from martwright.plans import upkeep
from martwright.plans.changes import (
    monthly_mart,
    replica,
    snapshot_diff,
    status_history,
    stock,
)
from martwright.plans.customers import activity, identity, scoring, segments
from martwright.plans.fulfilment import (
    carriers,
    inventory,
    outcomes,
    rebalancing,
    throughput,
)
from martwright.plans.loads import (
    checksums,
    databases,
    dumps,
    full_refresh,
    snapshots,
    sql_names,
)
from martwright.plans.marts import candidates, facts, refresh, rfm
from martwright.plans.marts.returns import mart_returns
from martwright.plans.quality import keys, orders, profile, reconciliation, shipments
from martwright.plans.sales import baskets, products, trends
from martwright.plans.sites import (
    capacity,
    explanations,
    maps,
    median,
    network,
    ranking,
)
from martwright.streaming import landing
from martwright.streaming.matching import overdue_orders
from martwright.streaming.orders import current_segments

JOBS = (
    snapshots.source_table_audit,
    snapshots.load_shop,
    snapshots.load_wms,
    checksums.snapshot_checksums,
    checksums.verify_load,
    refresh.build_marts,
    refresh.check_marts,
    full_refresh.full_refresh,
    databases.extract_table,
    databases.publish_table,
    databases.publish_rfm_mart,
    databases.publish_marts,
    dumps.ingest_dump,
    sql_names.register_tables,
    sql_names.sql_table_catalog,
    facts.mart_orders,
    facts.mart_sales_items,
    mart_returns,
    rfm.mart_rfm_customers,
    rfm.rfm_percent_ranks,
    candidates.mart_warehouse_candidates,
    candidates.mart_country_candidates,
    replica.orders_incremental_merge,
    replica.current_orders,
    stock.load_stock,
    stock.stored_stock,
    snapshot_diff.diff_orders,
    status_history.orders_status_history,
    monthly_mart.mart_orders_incremental,
    monthly_mart.refresh_sales_items,
    keys.orphan_key_audit,
    keys.sales_items_quarantine,
    profile.raw_column_profile,
    reconciliation.daily_mart_reconciliation,
    reconciliation.order_total_reconciliation,
    reconciliation.shop_wms_status_reconciliation,
    reconciliation.stock_reconciliation,
    shipments.shipment_timeline_audit,
    orders.double_submitted_orders,
    orders.order_city_backfill,
    segments.rfm_segment_summary,
    segments.rfm_segment_migration,
    segments.segment_category_mix,
    segments.segment_control_sample,
    scoring.rfm_by_country,
    scoring.rfm_monthly_history,
    scoring.approx_rfm_scores,
    activity.cohort_retention,
    activity.repurchase_intervals,
    activity.signup_conversion,
    activity.approx_customer_counts,
    identity.customer_identity_clusters,
    trends.daily_sales_trend,
    trends.approx_order_value_quantiles,
    products.sales_rollup,
    products.top_products_by_country,
    products.product_abc_classes,
    products.discount_response,
    products.approx_best_sellers,
    baskets.product_pair_affinity,
    baskets.frequent_product_sets,
    explanations.site_score_breakdown,
    explanations.site_demand_exclusions,
    ranking.warehouse_candidates_corrected,
    ranking.site_weight_sensitivity,
    ranking.domestic_site_ranking,
    ranking.approx_site_distance,
    network.nearest_warehouse,
    network.shipment_detour,
    network.new_site_saving,
    network.greedy_site_selection,
    network.warehouse_relocation,
    maps.demand_grid,
    maps.demand_regions,
    maps.site_radius_coverage,
    median.demand_median_point,
    capacity.capacity_assignment,
    outcomes.mart_order_fulfilment,
    outcomes.product_refund_rates,
    carriers.carrier_transit_times,
    carriers.shipping_cost_audit,
    throughput.warehouse_stage_times,
    throughput.warehouse_daily_backlog,
    inventory.inventory_reorder,
    inventory.warehouse_utilisation,
    inventory.open_order_allocation,
    rebalancing.stock_rebalancing,
    clusters.customer_clusters,
    customer_value.repurchase_model,
    customer_value.customer_value_model,
    recommendations.product_recommendations,
    transit.transit_time_model,
    returns.return_risk_model,
    forecast.weekly_demand_forecast,
    categories.product_category_model,
    anomalies.order_anomaly_scores,
    landing.follow,
    current_segments,
    overdue_orders,
    upkeep.show_table,
    upkeep.compact_table,
    upkeep.unused_folders,
)
