"""Generate small edge-case source tables. All values, including corrupt ones, are synthetic.

Only two invariants hold: keys are unique in the initial tables, and equal row numbers imply equal
rows. Expect nulls in any column, zero and negative dimension ids, extreme numbers and unusual text.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

from tillhouse.entities import CALENDAR, INVENTORY, PRODUCTS, SALES, STORES, Entity

NON_BMP_CHAR = "\N{TEDDY BEAR}"
STORE_IDS = [-1, 0, 2, 3, 5, 6, 7, 8, 9]
PRODUCT_IDS = [-2, 0, 1, 2, 3, 4, 5, 9, 10, 11, 12, 15, 2**40]
FIRST_DAYS = [
    date(2021, 4, 20),
    date(2021, 12, 15),
    date(2022, 4, 20),
    date(2022, 12, 15),
]
DAYS = [
    start_date + timedelta(days=n) for start_date in FIRST_DAYS for n in range(0, 36, 2)
]
BUNDLES = [[1, 2, 3, 10], [4, 5], [5, 9], [11, 12, 2**40]]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.batch_ids = count(1)
        self.register = []

    def maybe(self, typical_value, *edge_cases):
        """Return the typical value 80% of the time, otherwise null or one of the edge cases."""
        return (
            typical_value
            if self.random.random() < 0.8
            else self.pick([None, *edge_cases])
        )

    def moment(self) -> datetime:
        minutes = self.pick([0, 5, 7.5, 10, 24 * 60 - 0.01])
        return datetime(2023, 1, 1) + timedelta(
            days=self.random.randrange(45), minutes=minutes
        )

    def start_of(self, batch_id: int) -> datetime:
        """Return a batch start time around February 1 that is not monotonic in ``batch_id``."""
        return datetime(2023, 2, 1) + timedelta(hours=5 * batch_id * (-1) ** batch_id)

    def money(self) -> Decimal | None:
        amount = Decimal(self.random.randrange(1, 8) * 125) / 100
        return self.maybe(
            amount, Decimal(0), Decimal("-3.10"), Decimal("9999999999999999.99")
        )

    def day(self, key: int) -> tuple:
        day = DAYS[key % len(DAYS)]
        return (
            key,
            self.maybe(day, day),
            self.maybe(f"{day:%Y}", f" {day:%Y} ", f"+{day:%Y}"),
            self.maybe(f"{day:%m}", "-32768", "0" * 30 + "7"),
            self.maybe(f"{day:%B}", f"{day:%B} ".upper(), f" {day:%B}"),
            self.maybe(f"{day:%Y-%m}", "", "a/b=c"),
            self.maybe(f"{day:%V}", "32767"),
            self.maybe(f"{day:%G-%V}", ""),
        )

    def product(self, key: int) -> tuple:
        names = [
            "Clockwork Otter",
            "CLOCKWORK OTTER ",
            " Clockwork Otter",
            NON_BMP_CHAR * 50,
            "",
            None,
        ]
        category = self.maybe(
            self.pick(["Plush", "plush ", "Games", "Crème"]), "", "N/A"
        )
        return key, self.pick(names), category, self.money(), self.money()

    def store(self, key: int) -> tuple:
        names = [
            "Wimblequill Toys Ostermarl 2",
            "WIMBLEQUILL TOYS OSTERMARL 2  ",
            "",
            NON_BMP_CHAR * 50,
        ]
        city = self.pick(["Møra", "MØRA ", "Møra", "Mora"])
        return key, self.pick(names), city, self.pick(["Mall", "mall ", "Online"])

    def stock(self, key: int) -> tuple:
        store_id = self.pick(STORE_IDS)
        product_id = self.pick(PRODUCT_IDS)
        units = self.maybe(self.random.randrange(-1, 4), 32767, -32768)
        return key, self.maybe(store_id, 77), self.maybe(product_id, 88), units

    def sale(self, key: int) -> tuple:
        receipt = f"R{self.random.randrange(60)}"
        return (
            key,
            self.maybe(
                self.pick(DAYS), date(1960, 1, 1), date(2099, 12, 31), date(2021, 4, 21)
            ),
            self.maybe(self.pick(STORE_IDS), 3, 77, -5),
            self.maybe(self.pick(PRODUCT_IDS), 1, 88, 7, -5),
            self.maybe(self.pick([1, 1, 2, 3, -1, -2]), 0, 32767, -32768),
            self.maybe(
                receipt,
                "",
                "  ",
                "\t",
                "0",
                receipt.lower(),
                receipt + " ",
                NON_BMP_CHAR * 200,
            ),
        )

    def filled_sale(self, key: int) -> tuple:
        day = self.maybe(self.pick(DAYS))
        receipt = self.pick(["R1", "\t"])
        return (
            key,
            day,
            self.pick([3, -1]),
            self.pick([1, -2]),
            self.pick([2, -1]),
            receipt,
        )

    def bundled_sales(self) -> list[tuple]:
        """Generate receipt lines for baskets of co-occurring products, including duplicate lines."""
        keys, lines = count(10_001), []
        for basket_id in range(130):
            day = self.pick(DAYS)
            store_id = self.pick(STORE_IDS)
            bundle = self.pick(BUNDLES)
            for product_id in [*bundle, self.pick(bundle), self.pick(PRODUCT_IDS)]:
                lines.append(
                    (next(keys), day, store_id, product_id, 1, f"B{basket_id}")
                )
        return lines

    def batches(
        self,
        entity: Entity,
        row_factory: Callable[[int], tuple],
        keys: list[int],
        invalid_values: dict,
    ) -> list[tuple]:
        """Generate a mix of valid batches, one batch per invalid value, and unregistered batches."""

        def make_valid_batch(make_row=row_factory) -> list[tuple]:
            return [
                make_row(key)
                for key in self.random.sample(keys, min(len(keys) * 2 // 3, 80))
            ]

        def make_invalid_batch(column_index: int, value) -> list[tuple]:
            first, *rest = make_valid_batch()
            return [(*first[:column_index], value, *first[column_index + 1 :]), *rest]

        payloads = [
            make_valid_batch(),
            make_valid_batch(),
            make_valid_batch(),
            [],
            make_valid_batch() + make_valid_batch(),
            make_invalid_batch(0, None),
        ]
        payloads += [
            make_invalid_batch(column_index, value)
            for column_index in invalid_values
            for value in invalid_values[column_index]
        ]
        if entity == SALES:
            payloads += [
                make_valid_batch(self.filled_sale),
                make_valid_batch(self.filled_sale),
            ]
        redelivered_rows = make_valid_batch()
        payloads.append(redelivered_rows)
        self.random.shuffle(payloads)
        entity_names = [entity.name] * len(payloads) + [entity.name.upper(), None]

        row_numbers = iter(self.random.sample(range(-5_000, 5_000), 10_000))
        all_rows = []
        for entity_name, rows in zip(
            entity_names,
            [*payloads, make_valid_batch(), make_valid_batch()],
            strict=True,
        ):
            batch_id = next(self.batch_ids)
            if entity_name:
                self.register.append((batch_id, entity_name, self.start_of(batch_id)))
            batch = [(next(row_numbers), batch_id, self.moment(), *row) for row in rows]
            all_rows += batch + (
                batch[:5] * 2 if rows is redelivered_rows or not entity_name else []
            )
        self.random.shuffle(all_rows)
        return all_rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _RowGenerator(seed)
    sale_ids = [-(2**63), -7, *range(0, 1_000_000, 2_500), 2**63 - 1]
    invalid_numbers = [
        "",
        "20x1",
        "32768",
        "5\n",
        "\t5",
        "1.0",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    return {
        "calendar_days": [generator.day(key) for key in range(len(DAYS) + 8)],
        "products": [generator.product(key) for key in PRODUCT_IDS],
        "stores": [generator.store(key) for key in STORE_IDS] + [(4, None, None, None)],
        "inventory": [generator.stock(key) for key in range(-3, 250)],
        "receipt_lines": [generator.sale(key) for key in sale_ids]
        + generator.bundled_sales(),
        "calendar_batches": generator.batches(
            CALENDAR,
            generator.day,
            list(range(60, 100)),
            {2: invalid_numbers, 4: ["x" * 11], 7: [" " * 8]},
        ),
        "product_batches": generator.batches(
            PRODUCTS,
            generator.product,
            [*PRODUCT_IDS, 7, 88],
            {1: [NON_BMP_CHAR * 51], 2: [" " * 51]},
        ),
        "store_batches": generator.batches(
            STORES, generator.store, [*STORE_IDS, 77], {2: [None], 3: ["x" * 51]}
        ),
        "inventory_batches": generator.batches(
            INVENTORY, generator.stock, list(range(180, 280)), {}
        ),
        "receipt_line_batches": generator.batches(
            SALES,
            generator.sale,
            [*sale_ids[::6], *range(1, 100)],
            {5: [NON_BMP_CHAR * 201, " " * 201]},
        ),
        "load_batches": generator.register,
    }
