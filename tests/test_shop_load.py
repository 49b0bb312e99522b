"""The load of the shop tables against inserting row by row, on rows made up for this test."""

import random

from starmart.plans.shop_load import load_shop_tables
from starmart.sources.sinks import ParquetTables


def test_load_equals_inserting_row_by_row(spark, tmp_path):
    pick = random.Random(4)
    long = "é" * 101
    users = [(i, pick.choice(["Ann", "Bo", None, long[1:], long]), pick.choice([None, "a@x", "A@x", "a@x ", "b@x", "c@x", long])) for i in range(60)]
    products = [(i, pick.choice(["Pen", None, long]), pick.choice([None, 5]), pick.choice([None, 0, 3])) for i in range(30)]
    orders = [(i, pick.choice([None, 999, *range(60)]), pick.choice([None, 999, *range(30)]), pick.choice([1, 2, None])) for i in range(200)]
    want, held, accepted = {}, set(), {"shop_users": set(), "products": set(), "shop_orders": set()}

    def insert(table, row_id, rules):
        reasons = sorted(name for name, broken in rules.items() if broken)
        if reasons:
            want[table, row_id] = reasons
        else:
            accepted[table].add(row_id)
        return not reasons

    for i, name, email in users:
        rules = {"name not_null": name is None, "email not_null": email is None, "email unique": email in held}
        rules |= {f"{c} max_length_100": v is not None and len(v) > 100 for c, v in (("name", name), ("email", email))}
        if insert("shop_users", i, rules):
            held.add(email)
    for i, name, price, stock in products:
        insert("products", i, {"name not_null": name is None, "price not_null": price is None, "stock not_null": stock is None, "name max_length_100": name == long})
    for i, user, product, quantity in orders:
        insert("shop_orders", i, {
            "quantity not_null": quantity is None, "user_id foreign_key": user is not None and user not in accepted["shop_users"],
            "product_id foreign_key": product is not None and product not in accepted["products"],
        })

    tables = {
        "shop_users": spark.createDataFrame(users, "id long, name string, email string"),
        "products": spark.createDataFrame(products, "id long, name string, price int, stock int"),
        "shop_orders": spark.createDataFrame(orders, "id long, user_id long, product_id long, quantity int"),
    }
    sink = ParquetTables(f"{tmp_path}/tables")
    got = load_shop_tables(*tables.values(), ParquetTables(f"{tmp_path}/staging"), sink)
    assert {(r.table_name, r.id): r.reasons for r in got.collect()} == want
    for name, table in tables.items():
        kept, refused = sink.read(spark, name), sink.read(spark, f"refused_{name}").drop("reasons")
        assert {r.id for r in kept.collect()} == accepted[name]
        assert sorted(map(repr, kept.union(refused).collect())) == sorted(map(repr, table.collect()))
