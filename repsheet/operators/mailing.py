"""Statement mailing: render each statement into an outbox row (recipient, subject, body) with built-in string
expressions, then mark the recipients as sent. Delivery itself is left to the mail system reading the outbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.dates import previous_month_start
from repsheet.functions.money import format_pesos
from repsheet.operators.statements import monthly_statements, sent_flag_update, statement_recipients
from repsheet.sources.tables import Tables

# Spanish month names, January to December, for statement headings.
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre",
                  "noviembre", "diciembre"]


def _lines(arr: str, fmt, empty: str) -> Column:
    body = F.array_join(F.transform(F.col(arr), fmt), "\n")
    return F.when(F.size(arr) > 0, body).otherwise(F.lit(empty))


def render_statements(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Outbox rows for enabled statement recipients: member_id, recipient, subject, body."""
    month = previous_month_start(as_of)
    period = f"{SPANISH_MONTHS[month.month - 1]} de {month.year}"
    recipients = statement_recipients(t, as_of).select("member_id", "name", "email")
    # only these members' statements are computed
    due = t.with_tables(members=t.members.join(recipients.select("member_id"), "member_id", "left_semi").select(t.members.columns))
    st = monthly_statements(due, as_of, cfg).join(recipients, "member_id")
    first_name = F.initcap(F.split(F.trim(F.col("name")), " +").getItem(0))
    products = _lines("product_lines", lambda l: F.format_string(
        "  %s  %d x %s = %s", l["name"], l["units"], format_pesos(l["price"]), format_pesos(l["total"])),
        "  Sin compras de productos.")
    sessions = _lines("session_lines", lambda l: F.format_string(
        "  %s: %d compra(s), %s", l["name"], l["charges"], format_pesos(l["total"])), "  Sin compras de sesiones.")
    payments = _lines("payment_lines", lambda l: F.format_string(
        "  %s  %s  %s", F.date_format(l["paid_at"], "dd/MM/yyyy"), F.coalesce(l["method"], F.lit("")),
        format_pesos(l["amount"])), "  Sin abonos.")
    status = (F.when(F.col("status") == "due", F.concat(F.lit("Saldo pendiente: "), format_pesos("closing")))
              .when(F.col("status") == "in_favour", F.concat(F.lit("Saldo a favor: "),
                                                             format_pesos(F.abs(F.col("closing")))))
              .when(F.col("status") == "buy_package", F.lit("Su cuenta está al día; debe adquirir un nuevo plan."))
              .otherwise(F.lit("Su cuenta está al día.")))
    pending = F.when(F.col("pending_note"), F.format_string("\nSesiones pendientes por pagar: %d", F.col("pending")))
    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Hola"), F.coalesce(F.concat(F.lit(" "), first_name), F.lit("")), F.lit(",")),
        F.lit(f"Este es su estado de cuenta de {period}."),
        F.format_string("Saldo anterior: %s", format_pesos("opening")),
        F.format_string("Compras del mes: %s", format_pesos("purchases")),
        F.format_string("Abonos del mes: %s", format_pesos("paid")),
        F.format_string("Saldo al cierre: %s", format_pesos("closing")),
        F.lit("Productos:"), products,
        F.when(F.col("credit_closing").isNotNull(), F.concat(F.lit("Sesiones:\n"), sessions, F.format_string(
            "\n  Disponibles: %d", F.col("available")))),
        F.lit("Abonos:"), payments,
        F.concat(status, F.coalesce(pending, F.lit(""))),
    )
    return st.select("member_id", F.col("email").alias("recipient"),
                     F.lit(f"Estado de cuenta {period}").alias("subject"), body.alias("body"))


def members_with_sent_flags(t: Tables, as_of: dt.datetime) -> DataFrame:
    """The members table with the sent flags and times of a statement run at ``as_of``."""
    flags = sent_flag_update(t, as_of).drop("changed")
    rest = t.members.drop("statement_sent", "statement_sent_at")
    return rest.join(flags, "member_id").select(t.members.columns)
