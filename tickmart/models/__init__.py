"""Models trained on warehouse data. Each is fitted on all rows, and only its parameters are collected to the driver."""
