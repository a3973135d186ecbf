import gc
import weakref

import numpy as np
import pytest

from riskloom.kernels import trees


@pytest.mark.parametrize("explain", [trees.shapley_values, trees.interaction_values])
def test_explainer_releases_batch_without_garbage_collection(explain):
    tree = trees.Split(
        0, 0.5, True, 0.4, -1.0, trees.Split(1, 0.5, False, 0.5, 0.5, 2.0)
    )
    batch = np.random.default_rng(0).random((2, 100))
    batch_ref = weakref.ref(batch)
    gc.disable()
    try:
        explain([tree], batch)
        del batch
        assert batch_ref() is None
    finally:
        gc.enable()
