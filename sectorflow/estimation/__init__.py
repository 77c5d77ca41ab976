"""Statistical estimation for modellers: sketches, sampling, parameter fitting and prediction."""
