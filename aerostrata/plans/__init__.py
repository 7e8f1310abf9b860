"""Pipeline jobs for the landing, bronze, silver and gold layers."""
