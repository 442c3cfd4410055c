"""Read-only monitoring, analytics and models built on the lakehouse layers."""
