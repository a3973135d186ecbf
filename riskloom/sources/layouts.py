"""Schema definitions for all job input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from riskloom.settings import LABEL, ROW_ID


@dataclass(frozen=True)
class Layout:
    """A table schema: ordered column names and their Spark types.

    Headers are matched case-insensitively, and ``aliases`` maps alternative lower-case export headers
    to column names. ``optional`` columns are filled with nulls when missing from the input.
    """

    name: str
    types: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: frozenset[str] = frozenset()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def with_optional(self, *columns: str) -> "Layout":
        """Return a copy of this layout in which only ``columns`` are optional."""
        return replace(self, optional=frozenset(columns))


_PURCHASE_FIELDS = {
    "user_id": "bigint",
    "signup_time": "timestamp_ntz",
    "purchase_time": "timestamp_ntz",
    "purchase_value": "double",
    "device_id": "string",
    "channel": "string",
    "browser": "string",
    "sex": "string",
    "age": "int",
    "ip_address": "double",
    "referrer": "string",
    LABEL: "int",
}
_SHOP_ALIASES = {"source": "channel", "class": LABEL}

CARD_INPUTS = ("elapsed_seconds", *(f"v{number}" for number in range(1, 29)), "amount")

PURCHASES = Layout(
    "purchases",
    {ROW_ID: "bigint", **_PURCHASE_FIELDS},
    _SHOP_ALIASES,
    frozenset({"referrer"}),
)

PURCHASE_UPDATES = Layout(
    "purchase_updates",
    {
        "update_id": "bigint",
        ROW_ID: "bigint",
        "pulled_at": "timestamp_ntz",
        **_PURCHASE_FIELDS,
    },
    _SHOP_ALIASES,
    frozenset({"referrer"}),
)

PURCHASE_LINES = Layout(
    "purchase_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
)

IP_RANGES = Layout(
    "ip_ranges",
    {
        "lower_bound_ip_address": "double",
        "upper_bound_ip_address": "double",
        "country": "string",
    },
)

CARD_PAYMENTS = Layout(
    "card_payments",
    {ROW_ID: "bigint", **dict.fromkeys(CARD_INPUTS, "double"), LABEL: "int"},
    {"time": "elapsed_seconds", "class": LABEL},
)

SHOP_FEATURES = Layout(
    "shop_features",
    {
        ROW_ID: "bigint",
        "purchase_value": "double",
        "age": "double",
        "hour_of_day": "int",
        "day_of_week": "int",
        "time_since_signup": "double",
        "user_transaction_count": "bigint",
        "device_transaction_count": "bigint",
        "device_user_count": "bigint",
        "device_velocity_24h": "bigint",
        "channel": "string",
        "browser": "string",
        "sex": "string",
        "country": "string",
        LABEL: "int",
    },
    _SHOP_ALIASES,
)

# Feature columns are optional because cleaning drops those that are mostly null.
CLEAN_CARDS = Layout(
    "clean_cards", CARD_PAYMENTS.types, CARD_PAYMENTS.aliases, frozenset(CARD_INPUTS)
)

MODEL_SCORES = Layout(
    "model_scores",
    {
        "payment_id": "bigint",
        "dataset": "string",
        "model_key": "string",
        "fold": "int",
        LABEL: "int",
        "amount": "double",
        "score": "double",
    },
    optional=frozenset({"amount"}),
)

SEARCH_TRIALS = Layout(
    "search_trials",
    {
        "trial_id": "bigint",
        "search_id": "bigint",
        "dataset": "string",
        "model_key": "string",
        "param_c": "double",
        "n_trees": "int",
        "max_depth": "int",
        "learning_rate": "double",
        "fold": "int",
        "fold_score": "double",
    },
)

SAVED_MODELS = Layout(
    "saved_models",
    {
        "dataset": "string",
        "model_key": "string",
        "base_margin": "double",
        "threshold": "double",
    },
)

MODEL_INPUTS = Layout(
    "model_inputs",
    {
        "dataset": "string",
        "input_no": "int",
        "feature": "string",
        "source_column": "string",
        "input_kind": "string",
        "category": "string",
        "center": "double",
        "spread": "double",
    },
)

TREE_NODES = Layout(
    "tree_nodes",
    {
        "dataset": "string",
        "tree_no": "int",
        "node_no": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "split_value": "double",
        "left_no": "int",
        "right_no": "int",
        "missing_left": "boolean",
        "gain": "double",
        "cover": "double",
        "leaf_value": "double",
    },
)
