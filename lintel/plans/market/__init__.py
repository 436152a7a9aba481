"""Market views for analysts and dashboards: titles, locations, price distributions and data marts."""
