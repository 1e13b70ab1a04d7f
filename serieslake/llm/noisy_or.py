"""Multiple-instance logistic regression with a leaky noisy-OR (Viola, Platt and Zhang, 2005).

A bag is positive if any of its instances is; the leak probability accounts for positives that no
feature explains. An instance without evidence has zero probability, so size alone cannot make a
bag positive. Probabilities are represented as hazards, ``-log(1 - p)``, which are additive under
a noisy-OR.
"""

from dataclasses import dataclass

import numpy as np

# An instance's probability is about 0.5 when its feature weights sum to this value.
_LOGIT_OFFSET = 6.0
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.3
_DECAY_RATE = 0.9


@dataclass(frozen=True)
class Bags:
    """Sparse binary features: entry ``i`` assigns ``feature[i]`` to instance ``instance[i]``.

    Instance ``j`` belongs to bag ``bag[j]``, and ``count`` is the total number of bags.
    """

    instance: np.ndarray
    feature: np.ndarray
    bag: np.ndarray
    count: int


@dataclass(frozen=True)
class NoisyOr:
    """A noisy-OR model, parameterized by feature weights and the logit of the leak probability."""

    weights: np.ndarray
    leak: float

    def logits(self, bags: Bags) -> np.ndarray:
        return (
            np.bincount(bags.instance, self.weights[bags.feature], len(bags.bag))
            - _LOGIT_OFFSET
        )

    def chances(self, bags: Bags, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probabilities per instance and per bag."""
        instance_hazards = _logit_to_hazard(logits) - _logit_to_hazard(-_LOGIT_OFFSET)
        bag_hazards = np.bincount(
            bags.bag, instance_hazards, bags.count
        ) + _logit_to_hazard(self.leak)
        return _hazard_to_probability(instance_hazards), _hazard_to_probability(
            bag_hazards
        )


def fit(
    bags: Bags,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    l1_penalty: float,
) -> NoisyOr:
    """Maximise the likelihood of the bag labels, weighted by ``sample_weights``, using Adam.

    Feature weights are constrained to be non-negative, so benign words never offset toxic ones.
    ``l1_penalty`` encourages sparsity, keeping only the features needed to explain positive bags.
    """
    params = np.append(np.zeros(num_features), -_LOGIT_OFFSET)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(_TRAINING_STEPS):
        gradient = _gradient(
            NoisyOr(params[:-1], params[-1]), bags, labels, sample_weights
        )
        gradient[:-1] += l1_penalty
        first_moment += (1 - _DECAY_RATE) * (gradient - first_moment)
        second_moment += (1 - _DECAY_RATE) * (gradient**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return NoisyOr(params[:-1], params[-1])


def _gradient(
    model: NoisyOr, bags: Bags, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Compute the negative log-likelihood gradient with respect to the weights and the leak."""
    logits = model.logits(bags)
    _, bag_probs = model.chances(bags, logits)
    bag_grad = sample_weights * (1 - labels / np.maximum(bag_probs, 1e-100))
    instance_grad = bag_grad[bags.bag] * _hazard_to_probability(
        _logit_to_hazard(logits)
    )
    weight_grad = np.bincount(
        bags.feature, instance_grad[bags.instance], len(model.weights)
    )
    return np.append(
        weight_grad,
        bag_grad.sum() * _hazard_to_probability(_logit_to_hazard(model.leak)),
    )


def _logit_to_hazard(logit: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logit)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)
