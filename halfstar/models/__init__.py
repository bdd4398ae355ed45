"""Rating predictors: regularized biases, matrix factorization of their residuals, and hyperparameter tuning."""
