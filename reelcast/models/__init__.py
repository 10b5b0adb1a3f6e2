"""Revenue regressors: fitting, evaluation, selection and storage."""
