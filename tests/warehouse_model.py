"""What the warehouse jobs return, worked out one row at a time in plain Python.

Tables are lists of dicts. Each function in JOBS takes the tables of a folder by name and returns
the expected rows of the job it is filed under, as tuples in the job's column order.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

import pyarrow.parquet as pq

CENT, WIDE = Decimal("0.01"), Context(prec=400)
STAMP = re.compile(r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?")
SURROGATE = {"stores": "store_id", "customers": "customer_id", "products": "product_id",
             "transactions": "transaction_id", "transaction_items": "item_id"}


@cache
def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def get(row: dict | None, path: str):
    for part in path.split("."):
        row = None if row is None else row[part]
    return row


def fold(text: str | None) -> str | None:
    """Equal for texts that differ only in case and accents; spaces count."""
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()


def trimmed_upper(text: str | None) -> str | None:
    return None if text is None else text.strip(" ").upper()


def arrival(row: dict) -> tuple:
    """Sorts as Spark does: nulls first, text by its bytes."""
    parts = (row["src_file"], row["rec_pos"], row.get("item_pos", 0))
    return tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in parts)


def documents(folder: str) -> list[dict]:
    return sorted({repr(d): d for d in read(folder, "txn_docs")}.values(), key=arrival)


def cents(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(repr(value)).quantize(CENT, ROUND_HALF_UP, context=WIDE)


def clamp(value, limit):
    return None if value is None else max(-limit, min(limit, value))


def int32(value: int | None) -> int | None:
    return None if value is None else max(-(2**31), min(2**31 - 1, value))


def parsed(text: str | None) -> dt.datetime | None:
    found = STAMP.fullmatch((text or "").strip())
    if not found:
        return None
    day, time, fraction = found.groups()
    try:
        return dt.datetime.fromisoformat(f"{day} {time or '00:00:00'}{(fraction or '.0'):0<7}")
    except ValueError:
        return None


def whole_second(t: dt.datetime | None) -> dt.datetime | None:
    return None if t is None else (t + dt.timedelta(microseconds=500_000)).replace(microsecond=0)


def created(doc: dict) -> dt.datetime | None:
    return whole_second(parsed(doc["timestamp"]))


def names(full: str | None) -> tuple[str | None, str | None]:
    if full is None:
        return None, None
    tokens = full.split()
    return (tokens[0] if tokens else None), " ".join(tokens[1:])


def member(value: str | None, members: list[str]) -> str | None:
    return next((m for m in members if value is not None and value.rstrip(" ").lower() == m.lower()), None)


def region(doc: dict) -> str | None:
    return member(get(doc, "store.region"), ["North", "South", "East", "West"])


def payment_method(doc: dict) -> str | None:
    value = get(doc, "payment.method")
    return None if value is None else member(value, ["Credit Card", "Cash", "PayPal"]) or ""


def items(doc: dict) -> list[dict]:
    keys = {"src_file": doc["src_file"], "rec_pos": doc["rec_pos"], "transaction_code": doc["transaction_code"]}
    return [{**keys, "item_pos": n, **(i or dict.fromkeys(["product_code", "sku", "category", "unit_price", "quantity"]))}
            for n, i in enumerate(doc["line_items"] or [])]


def over_limit(doc: dict) -> list[str]:
    first, last = names(get(doc, "customer.personal_info.full_name"))
    basket = items(doc)
    fields = [
        ("store_code", 20, [get(doc, "store.store_code")]), ("location", 50, [get(doc, "store.location")]),
        ("customer_code", 20, [get(doc, "customer.customer_code")]), ("first_name", 50, [first]),
        ("last_name", 50, [last]), ("email", 100, [get(doc, "customer.personal_info.email")]),
        *[(f, n, [i[f] for i in basket]) for f, n in (("product_code", 20), ("sku", 50), ("category", 50))],
    ]
    return [name for name, limit, values in fields if any(len(v or "") > limit for v in values)]


def fatal(doc: dict) -> str | None:
    """The first reason for which no load can take the document."""
    over = set(over_limit(doc))
    checks = [
        ("bad_timestamp", doc["timestamp"] is not None and parsed(doc["timestamp"]) is None),
        ("missing_line_items", doc["line_items"] is None),
        ("bad_region", get(doc, "store.region") is not None and region(doc) is None),
        ("long_code", over & {"store_code", "customer_code", "product_code"}),
        ("long_location", "location" in over), ("long_name", over & {"first_name", "last_name"}),
        ("long_email", "email" in over), ("long_sku", "sku" in over), ("long_category", "category" in over),
        ("price_overflow", any(abs(cents(i["unit_price"]) or 0) >= 1_000_000 for i in items(doc))),
    ]
    return next((reason for reason, broken in checks if broken), None)


def file_verdicts(folder: str) -> list[tuple]:
    files = defaultdict(list)
    for d in documents(folder):
        files[d["src_file"]].append(d)
    out = []
    for path, docs in files.items():
        reasons = [r for r in map(fatal, docs) if r]
        positions = {d["rec_pos"] for d in docs} - {None}
        out.append((path, len(positions), len(reasons), "quarantined" if reasons else "ok", reasons[0] if reasons else None))
    return out


def batch(folder: str) -> list[dict]:
    bad = {v[0] for v in file_verdicts(folder) if v[3] == "quarantined"}
    return [d for d in documents(folder) if d["src_file"] not in bad]


def products_staged(docs: list[dict]) -> list[dict]:
    """Distinct product rows, each at its first arrival."""
    seen = {}
    for d in docs:
        for i in items(d):
            seen.setdefault((i["product_code"], i["sku"], i["category"], i["unit_price"]), i)
    return list(seen.values())


def upsert(stored: list[dict], arrivals: list[dict], id_col: str, code_col: str) -> list[dict]:
    """Known codes take the attributes of their last arrival; new and null codes add rows."""
    rows = [dict(r) for r in stored]
    known = defaultdict(list)
    for r in rows:
        known[fold(r[code_col])].append(r)
    known.pop(None, None)
    next_id = max([r[id_col] for r in rows], default=0) + 1
    for a in arrivals:
        key = fold(a[code_col])
        if key in known:
            for r in known[key]:
                r.update({k: v for k, v in a.items() if k != code_col})
        else:
            rows.append({id_col: next_id, **a})
            next_id += 1
            if key is not None:
                known[key] = [rows[-1]]
    return rows


def warehouse(folder: str) -> dict[str, list[dict]]:
    return {name: read(folder, f"wh_{name}") for name in SURROGATE}


def load(before: dict[str, list[dict]], docs: list[dict]) -> dict[str, list[dict]]:
    """The five tables after one batch."""
    after = {"stores": upsert(before["stores"], [
        {"store_code": get(d, "store.store_code"), "location": get(d, "store.location"), "region": region(d)} for d in docs
    ], "store_id", "store_code")}
    customers = []
    for d in docs:
        first, last = names(get(d, "customer.personal_info.full_name"))
        customers.append({
            "customer_code": get(d, "customer.customer_code"), "first_name": first, "last_name": last,
            "email": get(d, "customer.personal_info.email"), "loyalty_member": get(d, "customer.loyalty_member"),
        })
    after["customers"] = upsert(before["customers"], customers, "customer_id", "customer_code")
    after["products"] = upsert(before["products"], [
        {"product_code": p["product_code"], "sku": p["sku"], "category": p["category"], "price": cents(p["unit_price"])}
        for p in products_staged(docs)
    ], "product_id", "product_code")

    def ids(table: str, code_col: str) -> dict:
        return {fold(r[code_col]): r[SURROGATE[table]] for r in after[table] if r[code_col] is not None}

    stores, buyers, products = ids("stores", "store_code"), ids("customers", "customer_code"), ids("products", "product_code")
    after["transactions"] = list(before["transactions"])
    known = {fold(r["transaction_code"]) for r in before["transactions"]} - {None}
    next_id = max([r["transaction_id"] for r in before["transactions"]], default=0) + 1
    for d in docs:
        store, buyer = stores.get(fold(get(d, "store.store_code"))), buyers.get(fold(get(d, "customer.customer_code")))
        code = d["transaction_code"] and d["transaction_code"][:20]
        if store is None or buyer is None or fold(code) in known:
            continue
        if code is not None:
            known.add(fold(code))
        after["transactions"].append({
            "transaction_id": next_id, "transaction_code": code, "created_at": created(d), "store_id": store,
            "customer_id": buyer, "payment_method": payment_method(d),
            "total_amount": clamp(cents(get(d, "payment.total_amount")), Decimal("99999999.99")),
            "tax": clamp(cents(get(d, "payment.tax")), Decimal("9999.99")), "src_file": d["src_file"],
        })
        next_id += 1
    headers = ids("transactions", "transaction_code")
    after["transaction_items"] = list(before["transaction_items"])
    pairs = {(r["transaction_id"], r["product_id"]) for r in before["transaction_items"]}
    next_id = max([r["item_id"] for r in before["transaction_items"]], default=0) + 1
    for i in (i for d in docs for i in items(d)):
        pair = headers.get(fold(i["transaction_code"])), products.get(fold(i["product_code"]))
        if None in pair or pair in pairs:
            continue
        pairs.add(pair)
        after["transaction_items"].append({
            "item_id": next_id, "transaction_id": pair[0], "product_id": pair[1], "quantity": int32(i["quantity"]),
            "src_file": i["src_file"],
        })
        next_id += 1
    return after


def table_after(name: str, *columns: str):
    return lambda folder: [tuple(r[c] for c in columns) for r in load(warehouse(folder), batch(folder))[name]]


def load_report(folder: str) -> list[tuple]:
    before = warehouse(folder)
    after = load(before, batch(folder))
    return [(n, len(before[n]), len(after[n]) - len(before[n]), len(after[n])) for n in SURROGATE]


def replay_report(folder: str) -> list[tuple]:
    first = load(warehouse(folder), batch(folder))
    second = load(first, batch(folder))
    out = []
    for name, key in SURROGATE.items():
        later = {r[key]: r for r in second[name]}
        changed = sum(later[r[key]] != r for r in first[name])
        out.append((name, len(first[name]), len(second[name]), len(second[name]) - len(first[name]), changed))
    return out


def items_after(folder: str) -> list[tuple]:
    after = load(warehouse(folder), batch(folder))
    codes = {r["transaction_id"]: r["transaction_code"] for r in after["transactions"]}
    products = {r["product_id"]: r["product_code"] for r in after["products"]}
    return [(r["item_id"], codes.get(r["transaction_id"]), products.get(r["product_id"]), r["quantity"])
            for r in after["transaction_items"]]


def sales_after(folder: str) -> list[tuple]:
    """Per SKU its smallest spelling, lines, units and value at the current price."""
    after = load(warehouse(folder), batch(folder))
    products = {r["product_id"]: r for r in after["products"]}
    lines = defaultdict(list)
    for r in after["transaction_items"]:
        if r["product_id"] in products:
            p = products[r["product_id"]]
            lines[fold(p["sku"])].append((p["sku"], p["price"], r["quantity"]))
    out = []
    for sold in lines.values():
        units = [q for _, _, q in sold if q is not None]
        value = sum(p * q for _, p, q in sold if None not in (p, q))
        out.append((min((s for s, _, _ in sold if s is not None), default=None), len(sold), sum(units) if units else None, value))
    return out


def new_customer_ids(folder: str) -> list[tuple]:
    stored = read(folder, "wh_customers")
    known, out = {fold(r["customer_code"]) for r in stored} | {None}, []
    start = max(r["customer_id"] for r in stored) + 1
    for d in batch(folder):
        code = get(d, "customer.customer_code")
        if fold(code) not in known:
            known.add(fold(code))
            out.append((code, d["src_file"], d["rec_pos"], start + len(out)))
    return out


def price_changes(folder: str) -> list[tuple]:
    old = {r["product_id"]: r for r in read(folder, "wh_products") if r["product_code"] is not None}
    out = []
    for r in load(warehouse(folder), batch(folder))["products"]:
        was = old.get(r["product_id"])
        if was and was["price"] != r["price"]:
            a, b = was["price"], r["price"]
            out.append((r["product_id"], r["product_code"], a, b, None if b is None or not a else 100 * float(b - a) / float(a)))
    return out


def per_document(*values):
    """One row per document: its place, then the given values of it."""
    return lambda folder: [(d["src_file"], d["rec_pos"], *(v for f in values for v in f(d))) for d in documents(folder)]


def paths(*names_: str):
    return lambda d: [get(d, n) for n in names_]


def staging_counts(folder: str) -> list[tuple]:
    docs = documents(folder)
    counts = {"stg_products": len(products_staged(docs)), "stg_transaction_items": sum(len(items(d)) for d in docs)}
    return [*counts.items(), *((n, len(docs)) for n in ("stg_transactions", "stg_stores", "stg_customers"))]


def number_row(i: dict) -> tuple:
    price = cents(i["unit_price"])
    fits = price is None or abs(price) < 1_000_000
    return (i["src_file"], i["rec_pos"], i["item_pos"], price if fits else None, fits, int32(i["quantity"]),
            None if i["quantity"] is None else int32(i["quantity"]) != i["quantity"])


def basket_rows(folder: str) -> list[tuple]:
    out = []
    for d in documents(folder):
        if d["line_items"] is None:
            continue
        lines = [(i["unit_price"], i["quantity"]) for i in items(d)]
        total = tax = None
        if not any(None in line for line in lines):
            total = sum((Decimal(repr(p)) * q for p, q in lines), Decimal(0)).quantize(CENT, ROUND_HALF_UP, context=WIDE)
            tax = (total * Decimal("0.08")).quantize(CENT, ROUND_HALF_UP, context=WIDE)
        given = cents(get(d, "payment.total_amount")), cents(get(d, "payment.tax"))
        out.append((d["src_file"], d["rec_pos"], total, tax, *given, None not in given and (total, tax) == given))
    return out


def file_time(path: str | None) -> dt.datetime | None:
    found = re.search(r"transactions_(\d{8}_\d{6})", path or "")
    return dt.datetime.strptime(found[1], "%Y%m%d_%H%M%S") if found else None


def late_documents(folder: str) -> list[tuple]:
    out = []
    for d in documents(folder):
        event, landed = created(d), file_time(d["src_file"])
        if event and landed and landed - event > dt.timedelta(hours=24):
            hours = (landed - event).total_seconds() / 3600
            out.append((d["src_file"], d["rec_pos"], d["transaction_code"], event, landed, hours))
    return out


def store_days(folder: str) -> list[tuple]:
    seen, groups = set(), defaultdict(list)
    for d in documents(folder):
        code = fold(d["transaction_code"])
        if code is None or code not in seen:
            seen.add(code)
            t = created(d)
            groups[trimmed_upper(get(d, "store.store_code")), t and t.date()].append(d)
    out = []
    for (store, day), docs in groups.items():
        amounts = [a for d in docs if (a := get(d, "payment.total_amount")) is not None]
        late = sum(bool(day and (f := file_time(d["src_file"])) and day < f.date()) for d in docs)
        out.append((store, day, len(docs), sum(amounts) if amounts else None, late))
    return out


def resent(folder: str) -> list[tuple]:
    stored = {fold(r["transaction_code"]) for r in read(folder, "wh_transactions")}
    groups = defaultdict(list)
    for d in documents(folder):
        groups[fold(d["transaction_code"])].append(d)
    groups.pop(None, None)
    content = ("timestamp", "store", "customer", "line_items", "payment")
    return [(docs[0]["transaction_code"], len(docs), key in stored, len({repr([d[c] for c in content]) for d in docs}) > 1)
            for key, docs in groups.items() if len(docs) > 1 or key in stored]


def conflicts(folder: str) -> list[tuple]:
    found = defaultdict(list)
    for d in documents(folder):
        customer = get(d, "customer.personal_info.full_name"), get(d, "customer.personal_info.email"), get(d, "customer.loyalty_member")
        rows = [("store", get(d, "store.store_code"), (get(d, "store.location"), get(d, "store.region"))),
                ("customer", get(d, "customer.customer_code"), customer),
                *(("product", i["product_code"], (i["sku"], i["category"], i["unit_price"])) for i in items(d))]
        for entity, code, version in rows:
            if code is not None:
                found[entity, fold(code)].append((code, version))
    return [(entity, rows[0][0], len({v for _, v in rows}), len(rows))
            for (entity, _), rows in found.items() if len({v for _, v in rows}) > 1]


def clusters(folder: str) -> list[tuple]:
    links = [(r["customer_code"], r["email"]) for r in read(folder, "wh_customers")]
    links += [(get(d, "customer.customer_code"), get(d, "customer.personal_info.email")) for d in documents(folder)]
    parent: dict = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for code, email in links:
        if code is not None:
            mine = root(("code", fold(code)))
            if (email or "").strip():
                parent[root(("mail", email.strip().lower()))] = mine
    groups = defaultdict(list)
    for kind, key in list(parent):
        if kind == "code":
            groups[root((kind, key))].append(key)
    return [(key, min(g, key=str.encode), len(g)) for g in groups.values() for key in g]


def values(row):
    """A nested row as a tuple of its values."""
    if isinstance(row, dict):
        return tuple(map(values, row.values()))
    return [values(r) for r in row] if isinstance(row, list) else row


def nested(folder: str) -> list[tuple]:
    t = warehouse(folder)
    stores, customers, products = ({r[SURROGATE[n]]: r for r in t[n]} for n in ("stores", "customers", "products"))
    lines = defaultdict(list)
    for i in sorted(t["transaction_items"], key=lambda r: r["item_id"]):
        p = products.get(i["product_id"])
        lines[i["transaction_id"]].append({
            **{c: p and p[c] for c in ("product_code", "sku", "category")},
            "unit_price": float(p["price"]) if p and p["price"] is not None else None, "quantity": i["quantity"],
        })
    out = []
    for r in t["transactions"]:
        s, c = stores.get(r["store_id"]), customers.get(r["customer_id"])
        full = c and " ".join(n for n in (c["first_name"], c["last_name"]) if n) or None
        out.append(tuple(map(values, (
            r["transaction_id"], r["transaction_code"], r["created_at"] and r["created_at"].strftime("%Y-%m-%dT%H:%M:%S"),
            s and {k: s[k] for k in ("store_code", "location", "region")},
            c and {"customer_code": c["customer_code"], "personal_info": {"full_name": full, "email": c["email"]},
                   "loyalty_member": c["loyalty_member"]},
            lines[r["transaction_id"]] if r["transaction_id"] is not None else [],
            {"method": r["payment_method"], "currency": "USD",
             **{k: None if r[k] is None else float(r[k]) for k in ("total_amount", "tax")}},
        ))))
    return out


def stored_products(folder: str) -> dict:
    """By folded code, the stored product of the smallest id."""
    out = {}
    for p in sorted(read(folder, "wh_products"), key=lambda p: p["product_id"]):
        if p["product_code"] is not None:
            out.setdefault(fold(p["product_code"]), p)
    return out


def discounts(folder: str) -> list[tuple]:
    products, seen, groups = stored_products(folder), set(), defaultdict(list)
    for d in batch(folder):
        code = fold(d["transaction_code"])
        if code is not None and code in seen:
            continue
        seen.add(code)
        for i in items(d):
            if None not in (i["unit_price"], i["quantity"]):
                p = products.get(fold(i["product_code"]))
                paid, listed = Decimal(repr(i["unit_price"])), p and p["price"]
                off = Decimal(0) if listed is None else WIDE.multiply(listed - paid, i["quantity"])
                day = created(d) and created(d).date()
                groups[p and p["category"], day].append((i["quantity"], WIDE.multiply(paid, i["quantity"]), off))
    return [(*key, *(n if j == 0 else n.quantize(CENT, ROUND_HALF_UP, context=WIDE)
                     for j, n in enumerate(map(sum, zip(*rows))))) for key, rows in groups.items()]


def price_history(folder: str) -> list[tuple]:
    stored = stored_products(folder)
    spelled = {key: p["product_code"] for key, p in stored.items()}
    prices = defaultdict(dict)
    for key, p in stored.items():
        if p["price"] is not None:
            prices[key][dt.datetime.min] = p["price"]
    for d in batch(folder):
        for i in items(d):
            if i["product_code"] is not None:
                key = fold(i["product_code"])
                spelled.setdefault(key, i["product_code"])
                if i["unit_price"] is not None and created(d):
                    prices[key][created(d)] = cents(i["unit_price"])
    out = []
    for key, by_time in prices.items():
        versions = []
        for at, price in sorted(by_time.items()):
            if not versions or versions[-1][1] != price:
                versions.append((None if at == dt.datetime.min else at, price))
        ends = [at for at, _ in versions[1:]] + [None]
        out += [(spelled[key], n, price, at, end) for n, ((at, price), end) in enumerate(zip(versions, ends), 1)]
    return out


def accounts(folder: str) -> list[tuple]:
    """What became of each file's documents and items."""
    before = warehouse(folder)
    after = load(before, batch(folder))
    bad = {v[0] for v in file_verdicts(folder) if v[3] == "quarantined"}
    stored = {fold(r["transaction_code"]) for r in before["transactions"]} - {None}
    seen, files = set(), defaultdict(lambda: [0] * 8 + [0.0, Decimal(0)])
    for d in documents(folder):
        row, code = files[d["src_file"]], fold(d["transaction_code"] and d["transaction_code"][:20])
        if d["src_file"] in bad:
            fate = 1
        elif None in (get(d, "store.store_code"), get(d, "customer.customer_code")):
            fate = 2
        else:
            fate = 3 if code in stored else 4 if code in seen else 5
            seen |= {code} - {None}
        row[0] += 1
        row[fate] += 1
        row[6] += len(items(d))
        row[8] += get(d, "payment.total_amount") or 0.0
    for r in after["transaction_items"][len(before["transaction_items"]):]:
        files[r["src_file"]][7] += 1
    for r in after["transactions"][len(before["transactions"]):]:
        files[r["src_file"]][9] += r["total_amount"] or 0
    return [(path, *row) for path, row in files.items()]


def erased(folder: str) -> list[tuple]:
    asked = {fold(r["code"].strip()) for r in read(folder, "code_lookups") if r["kind"] == "customer" and r["code"] is not None}

    def shown(code, full, email):
        gone = code is not None and fold(code.strip()) in asked
        return (code, None, None) if gone else (code, full, email)

    stored = [("wh_customers", r["customer_id"], None, None, *shown(
        r["customer_code"], " ".join(n for n in (r["first_name"], r["last_name"]) if n) or None, r["email"]
    )) for r in read(folder, "wh_customers")]
    info = "customer.personal_info"
    return stored + [("txn_docs", None, d["src_file"], d["rec_pos"], *shown(
        get(d, "customer.customer_code"), get(d, f"{info}.full_name"), get(d, f"{info}.email")
    )) for d in documents(folder)]


def changes(folder: str) -> list[tuple]:
    """Rows that the load adds or changes, with the names of changed columns."""
    before = warehouse(folder)
    after, out = load(before, batch(folder)), []
    codes = {r["transaction_id"]: r["transaction_code"] for r in after["transactions"]}
    products = {r["product_id"]: r["product_code"] for r in after["products"]}
    for name, key in SURROGATE.items():
        old = {r[key]: r for r in before[name]}
        for r in after[name]:
            was = old.get(r[key])
            changed = None if was is None else [c for c in was if was[c] != r[c]]
            if changed != []:
                named = (codes[r["transaction_id"]], products[r["product_id"]]) if key == "item_id" else (r[f"{name[:-1]}_code"], None)
                out.append((name, "update" if was else "insert", r[key], *named, changed))
    return out


def padded(folder: str) -> list[tuple]:
    """Sets of rows whose codes are equal without the spaces around them, after the load."""
    after, kept, sets = load(warehouse(folder), batch(folder)), {}, []
    for name in ("stores", "customers", "products", "transactions"):
        key, groups = SURROGATE[name], defaultdict(list)
        for r in after[name]:
            if r[f"{name[:-1]}_code"] is not None:
                groups[fold(r[f"{name[:-1]}_code"].strip())].append((r[key], r[f"{name[:-1]}_code"].strip()))
        for rows in groups.values():
            kept.update({(key, i): min(rows)[0] for i, _ in rows})
            if len(rows) > 1:
                sets.append((name, key, min(rows)[0], min((c for _, c in rows), key=str.encode), len(rows)))

    def now(row: dict, key: str):
        return kept.get((key, row[key]), row[key])

    headers = [r for r in after["transactions"] if now(r, "transaction_id") == r["transaction_id"]]
    pairs = [(now(r, "transaction_id"), now(r, "product_id")) for r in after["transaction_items"]]
    pairs = [*{p for p in pairs if None not in p}, *[p for p in pairs if None in p]]
    referring = {
        "store_id": [now(r, "store_id") for r in headers], "customer_id": [now(r, "customer_id") for r in headers],
        "transaction_id": [t for t, _ in pairs], "product_id": [p for _, p in pairs],
    }
    return [(name, code, n, referring[key].count(first)) for name, key, first, code, n in sets]


JOBS = {
    "warehouse_change_feed": changes,
    "merge_padded_codes": padded,
    "discounts_by_category_day": discounts,
    "product_price_history": price_history,
    "reconcile_load_by_file": accounts,
    "erase_customers": erased,
    "load_star_schema": load_report,
    "resume_interrupted_load": load_report,
    "replay_load_idempotent": replay_report,
    "load_then_sales_by_sku": sales_after,
    "upsert_stores": table_after("stores", "store_id", "store_code", "location", "region"),
    "upsert_customers": table_after("customers", "customer_id", "customer_code", "first_name", "last_name", "email", "loyalty_member"),
    "upsert_products": table_after("products", "product_id", "product_code", "sku", "category", "price"),
    "insert_new_transactions": table_after(
        "transactions", "transaction_id", "transaction_code", "created_at", "store_id", "customer_id", "payment_method",
        "total_amount", "tax"),
    "insert_new_items": items_after,
    "assign_surrogate_keys": new_customer_ids,
    "price_changes_vs_warehouse": price_changes,
    "validate_landing_batch": file_verdicts,
    "stage_transactions": per_document(
        paths("transaction_code"), lambda d: [parsed(d["timestamp"])],
        paths("store.store_code", "customer.customer_code", "payment.method", "payment.total_amount", "payment.tax")),
    "stage_customers": per_document(
        paths("customer.customer_code"), lambda d: names(get(d, "customer.personal_info.full_name")),
        paths("customer.personal_info.email", "customer.loyalty_member")),
    "stage_overwrite": staging_counts,
    "split_customer_names": per_document(
        paths("customer.personal_info.full_name"), lambda d: names(get(d, "customer.personal_info.full_name"))),
    "parse_timestamp": per_document(
        paths("timestamp"), lambda d: [parsed(d["timestamp"]), d["timestamp"] is None or parsed(d["timestamp"]) is not None]),
    "conform_datetimes": per_document(lambda d: [created(d)]),
    "conform_enums": per_document(lambda d: [payment_method(d), region(d), get(d, "store.region") is None or region(d) is not None]),
    "conform_string_lengths": per_document(
        lambda d: [d["transaction_code"] and d["transaction_code"][:20], len(d["transaction_code"] or "") > 20, over_limit(d)]),
    "conform_numbers": lambda folder: [number_row(i) for d in documents(folder) for i in items(d)],
    "basket_totals": basket_rows,
    "batch_sales_by_store_day": store_days,
    "late_arrivals_report": late_documents,
    "resent_transactions_report": resent,
    "dimension_conflicts_in_batch": conflicts,
    "customer_identity_clusters": clusters,
    "nest_transactions": nested,
}
