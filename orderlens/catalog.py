"""The catalog of named jobs and of the reference SQL that states their results.

``JOBS`` maps a job name to its ``(spark, data_dir) -> DataFrame`` function;
``REFERENCE_SQL`` maps the jobs that have an exact answer to DuckDB SQL over
views named like the tables. ``python -m orderlens`` runs jobs by name.
"""

from __future__ import annotations

from orderlens.plans import customers as c
from orderlens.plans import approx as ap
from orderlens.plans import fulfilment as fu
from orderlens.plans import key_discovery as kd
from orderlens.plans import kpi_breaks as kb
from orderlens.plans import integrity as i
from orderlens.plans import operations as op
from orderlens.plans import payments as pa
from orderlens.plans import products as pr
from orderlens.plans import quality as q
from orderlens.plans import recommendations as rc
from orderlens.plans import refresh as rf
from orderlens.plans import reviews_geo as rg
from orderlens.plans import seller_choice as sc
from orderlens.plans import sellers as se
from orderlens.plans import status_log as sl
from orderlens.plans import marts as m
from orderlens.plans import models as ml
from orderlens.plans import validation as v
from orderlens.streaming import deliveries as sd
from orderlens.streaming import notices as sn
from orderlens.streaming import reviews as sr

JOBS = {
    "product_recommendations": rc.product_recommendations,
    "fulfilment_backlog_daily": op.fulfilment_backlog_daily,
    "late_delivery_cause": op.late_delivery_cause,
    "seller_churn_by_cohort": op.seller_churn_by_cohort,
    "review_response_time": op.review_response_time,
    "complaint_terms": op.complaint_terms,
    "basket_value_by_state_pair": op.basket_value_by_state_pair,
    "dashboard_cube": op.dashboard_cube,
    "nightly_refresh": rf.nightly_refresh,
    "seller_record_at_purchase": sc.seller_record_at_purchase,
    "nearest_sellers": sc.nearest_sellers,
    "kpi_breaks": kb.kpi_breaks,
    "key_discovery": kd.key_discovery,
    "stuck_order_alerts": sn.stuck_order_alerts,
    "unreviewed_deliveries": sn.unreviewed_deliveries,
    "status_transitions": sl.status_transitions,
    "status_log_mismatches": sl.status_log_mismatches,
    "repurchase_after_delivery": op.repurchase_after_delivery,
    "table_row_counts": v.table_row_counts,
    "key_uniqueness": v.key_uniqueness,
    "item_key_multiplicity": v.item_key_multiplicity,
    "payment_key_multiplicity": v.payment_key_multiplicity,
    "review_key_multiplicity": v.review_key_multiplicity,
    "items_per_order": v.items_per_order,
    "payments_per_order": v.payments_per_order,
    "reviews_per_order": v.reviews_per_order,
    "customer_identity": v.customer_identity,
    "orders_per_customer": v.orders_per_customer,
    "missing_profile": v.missing_profile,
    "missing_by_status": v.missing_by_status,
    "delivered_missing_dates": v.delivered_missing_dates,
    "canceled_but_delivered": v.canceled_but_delivered,
    "stage_reversals": v.stage_reversals,
    "reversal_gap_stats": v.reversal_gap_stats,
    "reversal_gap_distribution": v.reversal_gap_distribution,
    "reversal_gap_outliers": v.reversal_gap_outliers,
    "before_purchase_counts": v.before_purchase_counts,
    "before_purchase_by_status": v.before_purchase_by_status,
    "delivered_before_carrier": v.delivered_before_carrier,
    "duplicate_audit": i.duplicate_audit,
    "drop_exact_duplicates": i.drop_exact_duplicates,
    "dimension_key_uniqueness": i.dimension_key_uniqueness,
    "orphan_records": i.orphan_records,
    "order_date_range": i.order_date_range,
    "join_inflation": i.join_inflation,
    "repeat_purchase_rate": i.repeat_purchase_rate,
    "geolocation_by_zip": i.geolocation_by_zip,
    "order_quality_flags": m.order_quality_flags,
    "latest_review_per_order": m.latest_review_per_order,
    "order_mart": m.order_mart,
    "customer_mart": m.customer_mart,
    "monthly_kpis": c.monthly_kpis,
    "repurchase_intervals": c.repurchase_intervals,
    "cohort_retention": c.cohort_retention,
    "cohort_revenue_retention": c.cohort_revenue_retention,
    "new_vs_returning_monthly": c.new_vs_returning_monthly,
    "rfm_segments": c.rfm_segments,
    "orders_by_state": c.orders_by_state,
    "purchase_weekday_hour": c.purchase_weekday_hour,
    "daily_orders_rolling": c.daily_orders_rolling,
    "order_funnel": fu.order_funnel,
    "funnel_by_month": fu.funnel_by_month,
    "delivery_performance": fu.delivery_performance,
    "delay_vs_review": fu.delay_vs_review,
    "cancellation_rate_by_month": fu.cancellation_rate_by_month,
    "promise_accuracy_by_month": fu.promise_accuracy_by_month,
    "payment_type_mix": pa.payment_type_mix,
    "installments_by_value_band": pa.installments_by_value_band,
    "payment_reconciliation": pa.payment_reconciliation,
    "installments_vs_lost_orders": pa.installments_vs_lost_orders,
    "category_monthly_revenue": pr.category_monthly_revenue,
    "untranslated_categories": pr.untranslated_categories,
    "freight_share_by_category": pr.freight_share_by_category,
    "top_products_by_category": pr.top_products_by_category,
    "co_purchased_categories": pr.co_purchased_categories,
    "basket_size_distribution": pr.basket_size_distribution,
    "review_score_by_category": pr.review_score_by_category,
    "category_repeat_rate": pr.category_repeat_rate,
    "seller_scorecard": se.seller_scorecard,
    "top_sellers_by_month": se.top_sellers_by_month,
    "seller_concentration": se.seller_concentration,
    "seller_activity_cohorts": se.seller_activity_cohorts,
    "state_delivery_lanes": se.state_delivery_lanes,
    "estimate_accuracy_by_lane": se.estimate_accuracy_by_lane,
    "seller_customer_distance": se.seller_customer_distance,
    "freight_by_distance_band": se.freight_by_distance_band,
    "seller_review_trend": se.seller_review_trend,
    "review_score_distribution": rg.review_score_distribution,
    "review_comment_rate": rg.review_comment_rate,
    "geolocation_outliers": rg.geolocation_outliers,
    "city_name_variants": rg.city_name_variants,
    "approx_monthly_buyers": ap.approx_monthly_buyers,
    "approx_delivery_quantiles": ap.approx_delivery_quantiles,
    "approx_rfm_cutpoints": ap.approx_rfm_cutpoints,
    "validation_report": q.validation_report,
    "quarantine_bad_rows": q.quarantine_bad_rows,
    "streaming_daily_reviews": sr.streaming_daily_reviews,
    "streaming_late_deliveries": sd.streaming_late_deliveries,
    "rfm_kmeans_clusters": ml.rfm_kmeans_clusters,
    "low_review_classifier": ml.low_review_classifier,
    "repurchase_propensity": ml.repurchase_propensity,
    "delivery_days_regression": ml.delivery_days_regression,
    "basket_rules": ml.basket_rules,
    "customer_lifetime_value": ml.customer_lifetime_value,
    "late_delivery_forecast": ml.late_delivery_forecast,
}

REFERENCE_SQL = {
    "fulfilment_backlog_daily": op.FULFILMENT_BACKLOG_DAILY_SQL,
    "late_delivery_cause": op.LATE_DELIVERY_CAUSE_SQL,
    "seller_churn_by_cohort": op.SELLER_CHURN_BY_COHORT_SQL,
    "review_response_time": op.REVIEW_RESPONSE_TIME_SQL,
    "basket_value_by_state_pair": op.BASKET_VALUE_BY_STATE_PAIR_SQL,
    "dashboard_cube": op.DASHBOARD_CUBE_SQL,
    "nightly_refresh": rf.NIGHTLY_REFRESH_SQL,
    "seller_record_at_purchase": sc.SELLER_RECORD_AT_PURCHASE_SQL,
    "nearest_sellers": sc.NEAREST_SELLERS_SQL,
    "status_transitions": sl.STATUS_TRANSITIONS_SQL,
    "status_log_mismatches": sl.STATUS_LOG_MISMATCHES_SQL,
    "repurchase_after_delivery": op.REPURCHASE_AFTER_DELIVERY_SQL,
    "table_row_counts": v.TABLE_ROW_COUNTS_SQL,
    "key_uniqueness": v.KEY_UNIQUENESS_SQL,
    "item_key_multiplicity": v.ITEM_KEY_MULTIPLICITY_SQL,
    "payment_key_multiplicity": v.PAYMENT_KEY_MULTIPLICITY_SQL,
    "review_key_multiplicity": v.REVIEW_KEY_MULTIPLICITY_SQL,
    "items_per_order": v.ITEMS_PER_ORDER_SQL,
    "payments_per_order": v.PAYMENTS_PER_ORDER_SQL,
    "reviews_per_order": v.REVIEWS_PER_ORDER_SQL,
    "customer_identity": v.CUSTOMER_IDENTITY_SQL,
    "orders_per_customer": v.ORDERS_PER_CUSTOMER_SQL,
    "missing_profile": v.MISSING_PROFILE_SQL,
    "missing_by_status": v.MISSING_BY_STATUS_SQL,
    "delivered_missing_dates": v.DELIVERED_MISSING_DATES_SQL,
    "canceled_but_delivered": v.CANCELED_BUT_DELIVERED_SQL,
    "stage_reversals": v.STAGE_REVERSALS_SQL,
    "reversal_gap_stats": v.REVERSAL_GAP_STATS_SQL,
    "reversal_gap_distribution": v.REVERSAL_GAP_DISTRIBUTION_SQL,
    "reversal_gap_outliers": v.REVERSAL_GAP_OUTLIERS_SQL,
    "before_purchase_counts": v.BEFORE_PURCHASE_COUNTS_SQL,
    "before_purchase_by_status": v.BEFORE_PURCHASE_BY_STATUS_SQL,
    "delivered_before_carrier": v.DELIVERED_BEFORE_CARRIER_SQL,
    "duplicate_audit": i.DUPLICATE_AUDIT_SQL,
    "drop_exact_duplicates": i.DROP_EXACT_DUPLICATES_SQL,
    "dimension_key_uniqueness": i.DIMENSION_KEY_UNIQUENESS_SQL,
    "orphan_records": i.ORPHAN_RECORDS_SQL,
    "order_date_range": i.ORDER_DATE_RANGE_SQL,
    "join_inflation": i.JOIN_INFLATION_SQL,
    "repeat_purchase_rate": i.REPEAT_PURCHASE_RATE_SQL,
    "geolocation_by_zip": i.GEOLOCATION_BY_ZIP_SQL,
    "order_quality_flags": m.ORDER_QUALITY_FLAGS_SQL,
    "latest_review_per_order": m.LATEST_REVIEW_PER_ORDER_SQL,
    "order_mart": m.ORDER_MART_SQL,
    "customer_mart": m.CUSTOMER_MART_SQL,
    "monthly_kpis": c.MONTHLY_KPIS_SQL,
    "repurchase_intervals": c.REPURCHASE_INTERVALS_SQL,
    "cohort_retention": c.COHORT_RETENTION_SQL,
    "cohort_revenue_retention": c.COHORT_REVENUE_RETENTION_SQL,
    "new_vs_returning_monthly": c.NEW_VS_RETURNING_MONTHLY_SQL,
    "rfm_segments": c.RFM_SEGMENTS_SQL,
    "orders_by_state": c.ORDERS_BY_STATE_SQL,
    "purchase_weekday_hour": c.PURCHASE_WEEKDAY_HOUR_SQL,
    "daily_orders_rolling": c.DAILY_ORDERS_ROLLING_SQL,
    "order_funnel": fu.ORDER_FUNNEL_SQL,
    "funnel_by_month": fu.FUNNEL_BY_MONTH_SQL,
    "delivery_performance": fu.DELIVERY_PERFORMANCE_SQL,
    "delay_vs_review": fu.DELAY_VS_REVIEW_SQL,
    "cancellation_rate_by_month": fu.CANCELLATION_RATE_BY_MONTH_SQL,
    "promise_accuracy_by_month": fu.PROMISE_ACCURACY_BY_MONTH_SQL,
    "payment_type_mix": pa.PAYMENT_TYPE_MIX_SQL,
    "installments_by_value_band": pa.INSTALLMENTS_BY_VALUE_BAND_SQL,
    "payment_reconciliation": pa.PAYMENT_RECONCILIATION_SQL,
    "installments_vs_lost_orders": pa.INSTALLMENTS_VS_LOST_ORDERS_SQL,
    "category_monthly_revenue": pr.CATEGORY_MONTHLY_REVENUE_SQL,
    "untranslated_categories": pr.UNTRANSLATED_CATEGORIES_SQL,
    "freight_share_by_category": pr.FREIGHT_SHARE_BY_CATEGORY_SQL,
    "top_products_by_category": pr.TOP_PRODUCTS_BY_CATEGORY_SQL,
    "co_purchased_categories": pr.CO_PURCHASED_CATEGORIES_SQL,
    "basket_size_distribution": pr.BASKET_SIZE_DISTRIBUTION_SQL,
    "review_score_by_category": pr.REVIEW_SCORE_BY_CATEGORY_SQL,
    "category_repeat_rate": pr.CATEGORY_REPEAT_RATE_SQL,
    "seller_scorecard": se.SELLER_SCORECARD_SQL,
    "top_sellers_by_month": se.TOP_SELLERS_BY_MONTH_SQL,
    "seller_concentration": se.SELLER_CONCENTRATION_SQL,
    "seller_activity_cohorts": se.SELLER_ACTIVITY_COHORTS_SQL,
    "state_delivery_lanes": se.STATE_DELIVERY_LANES_SQL,
    "estimate_accuracy_by_lane": se.ESTIMATE_ACCURACY_BY_LANE_SQL,
    "seller_customer_distance": se.SELLER_CUSTOMER_DISTANCE_SQL,
    "freight_by_distance_band": se.FREIGHT_BY_DISTANCE_BAND_SQL,
    "seller_review_trend": se.SELLER_REVIEW_TREND_SQL,
    "review_score_distribution": rg.REVIEW_SCORE_DISTRIBUTION_SQL,
    "review_comment_rate": rg.REVIEW_COMMENT_RATE_SQL,
    "geolocation_outliers": rg.GEOLOCATION_OUTLIERS_SQL,
    "city_name_variants": rg.CITY_NAME_VARIANTS_SQL,
    "quarantine_bad_rows": q.QUARANTINE_BAD_ROWS_SQL,
    "streaming_daily_reviews": sr.STREAMING_DAILY_REVIEWS_SQL,
    "streaming_late_deliveries": sd.STREAMING_LATE_DELIVERIES_SQL,
    "stuck_order_alerts": sn.STUCK_ORDER_ALERTS_SQL,
    "unreviewed_deliveries": sn.UNREVIEWED_DELIVERIES_SQL,
}
