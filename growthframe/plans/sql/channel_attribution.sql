-- purchases joined with every earlier session of their user, revenue credited by first, last and all of them
with s as (
    select user_id, session_id, max_by(session_start, ingested_at) session_start, max_by(lower(trim(channel, E' \t\n\r')), ingested_at) channel
    from app_sessions where user_id is not null group by user_id, session_id
), p as (
    select distinct on (payment_id) payment_id, user_id, paid_at, amount from payments
    where lower(trim(status, E' \t\n\r')) = 'succeeded' and amount is not null
), t as (
    select p.payment_id, p.amount, s.channel,
           row_number() over (partition by p.payment_id order by s.session_start, s.session_id) i,
           count(s.session_id) over (partition by p.payment_id) k
    from p left join s on s.user_id = p.user_id and s.session_start <= p.paid_at
), r as (
    select case when k = 0 then 'unknown' else channel end channel,
           sum(case when i = 1 then amount else 0 end) f, sum(case when i = greatest(k, 1) then amount else 0 end) l,
           sum(amount::double / greatest(k, 1)) a
    from t group by 1
), latest as (
    select max_by(lower(trim(channel, E' \t\n\r')), reported_at) channel, arg_max_null(cost, reported_at) cost
    from ad_spend group by spend_date, campaign_id
), m as (
    select channel, sum(cost) spend from latest where cost is not null group by channel
)
select coalesce(r.channel, m.channel) as channel, coalesce(f, 0)::decimal(18,2) revenue_first, coalesce(l, 0)::decimal(18,2) revenue_last,
       coalesce(a, 0)::double revenue_linear, spend::decimal(18,2) spend,
       case when spend <> 0 then coalesce(f, 0)::double / spend::double - 1 end romi_first,
       case when spend <> 0 then coalesce(l, 0)::double / spend::double - 1 end romi_last,
       case when spend <> 0 then coalesce(a, 0) / spend::double - 1 end romi_linear
from r full join m on r.channel = m.channel
