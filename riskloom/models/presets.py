"""Feature sets for the two datasets, and the three candidate models compared on each."""

from riskloom.models.fitting import SMOTE, WEIGHTS, Preparation, Recipe
from riskloom.models.learners import BoostedTrees, Logistic
from riskloom.operators.encoding import FeatureSet
from riskloom.sources.layouts import CARD_INPUTS, CLEAN_CARDS, SHOP_FEATURES

SHOP, CARD = "shop", "card"
LOGREG_SMOTE = "logreg_smote"
TREES_SMOTE = "trees_smote"
TREES_WEIGHTED = "trees_weighted"

FEATURES = {
    SHOP: FeatureSet(
        numeric=(
            "purchase_value",
            "age",
            "hour_of_day",
            "day_of_week",
            "time_since_signup",
            "user_transaction_count",
            "device_transaction_count",
            "device_user_count",
            "device_velocity_24h",
        ),
        categorical=("channel", "browser", "sex", "country"),
        min_frequency=0.01,
    ),
    CARD: FeatureSet(numeric=CARD_INPUTS),
}

# Training table for each dataset.
TRAINING_TABLES = {SHOP: SHOP_FEATURES, CARD: CLEAN_CARDS}

# Hyperparameter values for grid search.
_TREE_GRID = {"n_trees": (200, 400), "max_depth": (3, 6), "learning_rate": (0.05, 0.2)}
GRIDS = {
    LOGREG_SMOTE: {"param_c": (0.1, 1.0, 10.0)},
    TREES_SMOTE: _TREE_GRID,
    TREES_WEIGHTED: _TREE_GRID,
}

# With early stopping on a validation set, only the grid's largest tree count is needed.
STOPPING_GRID = _TREE_GRID | {"n_trees": (400,)}
# With a minimum relative gain per tree, the lower learning rate would only stop earlier on the same curve.
MIN_GAIN_GRID = STOPPING_GRID | {"learning_rate": (0.2,)}

# Fallback hyperparameters for when no search result is available.
_TREE_FALLBACK = {"n_trees": 400, "max_depth": 3, "learning_rate": 0.05}
FALLBACKS = {
    LOGREG_SMOTE: {"param_c": 1.0},
    TREES_SMOTE: _TREE_FALLBACK,
    TREES_WEIGHTED: _TREE_FALLBACK,
}


def default_recipe(dataset: str, model_key: str) -> Recipe:
    """Return a candidate model's recipe with default hyperparameters.

    The logistic model is the interpretable baseline. The two tree models differ only in how they handle
    class imbalance, so that balancing strategies are compared as well as model families.
    """
    balance_strategy, learner = {
        LOGREG_SMOTE: (SMOTE, Logistic()),
        TREES_SMOTE: (SMOTE, BoostedTrees()),
        TREES_WEIGHTED: (WEIGHTS, BoostedTrees()),
    }[model_key]
    return Recipe(model_key, Preparation(FEATURES[dataset], balance_strategy), learner)


def grid_points(dataset: str, *model_keys: str) -> list[Recipe]:
    """Return a recipe for each grid point of the given models, or of all three if none are given."""
    return [
        recipe
        for key in model_keys or GRIDS
        for recipe in default_recipe(dataset, key).grid(**GRIDS[key])
    ]
