"""Jobs that move data between medallion layers, and the control tables that configure them."""
