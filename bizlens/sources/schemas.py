"""One declared StructType per input table; nothing is inferred on load."""

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    # loyalty
    "diner_sales": _schema(("customer_id", S), ("order_date", D), ("product_id", I)),
    "diner_menu": _schema(("product_id", I), ("product_name", S), ("price", I)),
    "diner_members": _schema(("customer_id", S), ("join_date", D)),
    # delivery
    "runners": _schema(("runner_id", L), ("registration_date", D)),
    "customer_orders": _schema(("order_id", L), ("customer_id", L), ("pizza_id", I),
                               ("exclusions", S), ("extras", S), ("order_time", TS)),
    "runner_orders": _schema(("order_id", L), ("runner_id", L), ("pickup_time", S),
                             ("distance", S), ("duration", S), ("cancellation", S),
                             ("rating", I)),
    "pizza_recipes": _schema(("pizza_id", I), ("pizza_name", S), ("toppings", S)),
    "pizza_toppings": _schema(("topping_id", I), ("topping_name", S)),
    # subscriptions
    "subscriptions": _schema(("customer_id", L), ("plan_id", I), ("start_date", D)),
    # bank
    "customer_nodes": _schema(("customer_id", L), ("region_id", I), ("node_id", I),
                              ("start_date", D), ("end_date", D)),
    "customer_transactions": _schema(("customer_id", L), ("txn_date", D),
                                     ("txn_type", S), ("txn_amount", I)),
    # weekly sales
    "weekly_sales": _schema(("week_date", S), ("region", S), ("platform", S),
                            ("segment", S), ("customer_type", S),
                            ("transactions", L), ("sales", L)),
}
