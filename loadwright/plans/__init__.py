"""Load plans: transfer specs and the steps that load an extract into a target and audit the result."""
